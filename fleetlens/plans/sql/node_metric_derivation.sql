WITH RECURSIVE i AS (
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
  SELECT host, itemid, clock, ns, 'patroni.visible_cluster_members' AS key, json_extract(value, '$.visible_cluster_members') AS j FROM v),
x AS (
SELECT host, itemid, clock, ns, key,
       CASE WHEN json_type(j) = 'NULL' THEN NULL ELSE json_extract_string(j, '$') END AS value
FROM m WHERE j IS NOT NULL),
flag AS (
  SELECT host, key, clock, ns,
         CASE WHEN lower(value) IN ('true', 't', 'yes', 'y', 'on', 'up', 'running', 'enabled', 'available') THEN '1'
              WHEN lower(value) IN ('false', 'f', 'no', 'n', 'off', 'down', 'unused', 'disabled', 'unavailable') THEN '0'
              WHEN TRY_CAST(value AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(value AS DOUBLE))
                   AND TRY_CAST(value AS DOUBLE) <> 0 THEN '1'
              WHEN TRY_CAST(value AS DOUBLE) = 0 THEN '0' END AS value
  FROM x WHERE key = 'patroni.cluster_unlocked'),
hb AS (SELECT host, key, clock, ns, value,
              row_number() OVER (PARTITION BY host, key ORDER BY clock, ns) AS rn
       FROM x WHERE key IN ('patroni.scope', 'patroni.version') AND value IS NOT NULL),
r(host, key, rn, clock, ns, value, kept, last_clock, last_value) AS (
  SELECT host, key, rn, clock, ns, value, true, clock, value FROM hb WHERE rn = 1
  UNION ALL
  SELECT o.host, o.key, o.rn, o.clock, o.ns, o.value,
         o.value <> r.last_value OR o.clock - r.last_clock >= 300,
         CASE WHEN o.value <> r.last_value OR o.clock - r.last_clock >= 300 THEN o.clock ELSE r.last_clock END,
         CASE WHEN o.value <> r.last_value OR o.clock - r.last_clock >= 300 THEN o.value ELSE r.last_value END
  FROM r JOIN hb o ON o.host = r.host AND o.key = r.key AND o.rn = r.rn + 1)
SELECT host, key, clock, ns, value FROM flag WHERE value IS NOT NULL
UNION ALL
SELECT host, key, clock, ns, value FROM r WHERE kept
UNION ALL
SELECT host, key, clock, ns, value FROM x
WHERE key NOT IN ('patroni.cluster_unlocked', 'patroni.scope', 'patroni.version')
