WITH i AS (
  SELECT c.itemid, h.name AS host FROM item_catalog c JOIN hosts h ON h.hostid = c.hostid
  WHERE c.name = 'Patroni node''s collected data'),
t AS (SELECT DISTINCT t.itemid, t.clock, t.ns, t.value, i.host
      FROM history_text t JOIN i ON i.itemid = t.itemid),
v AS (SELECT * FROM t WHERE CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT'),
m AS (
  SELECT host, itemid, clock, ns, 'patroni.cluster_unlocked' AS key, json_extract(value, '$.cluster_unlocked') AS j FROM v
  UNION ALL
  SELECT host, itemid, clock, ns, 'patroni.db_port_check_failed_cluster_members' AS key, json_extract(value, '$.db_port_check_failed_cluster_members') AS j FROM v
  UNION ALL
  SELECT host, itemid, clock, ns, 'patroni.monitoring_error' AS key, json_extract(value, '$.patroni_monitoring_error') AS j FROM v
  UNION ALL
  SELECT host, itemid, clock, ns, 'patroni.monitoring_state' AS key, json_extract(value, '$.patroni_monitoring_state') AS j FROM v
  UNION ALL
  SELECT host, itemid, clock, ns, 'patroni.role' AS key, json_extract(value, '$.role') AS j FROM v
  UNION ALL
  SELECT host, itemid, clock, ns, 'patroni.scope' AS key, json_extract(value, '$.patroni.scope') AS j FROM v
  UNION ALL
  SELECT host, itemid, clock, ns, 'patroni.state' AS key, json_extract(value, '$.state') AS j FROM v
  UNION ALL
  SELECT host, itemid, clock, ns, 'patroni.version' AS key, json_extract(value, '$.patroni.version') AS j FROM v
  UNION ALL
  SELECT host, itemid, clock, ns, 'patroni.visible_cluster_members' AS key, json_extract(value, '$.visible_cluster_members') AS j FROM v)
SELECT host, itemid, clock, ns, key,
       CASE WHEN json_type(j) = 'NULL' THEN NULL ELSE json_extract_string(j, '$') END AS value
FROM m WHERE j IS NOT NULL
