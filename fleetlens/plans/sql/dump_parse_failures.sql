WITH i AS (
  SELECT c.itemid, c.name AS item_name, h.name AS host FROM item_catalog c JOIN hosts h ON h.hostid = c.hostid
  WHERE c.name IN ('PostgreSQL: pg_stat_activity dump', 'PostgreSQL: pg_stat_statements dump',
                   'Patroni node''s collected data', 'Patroni node''s configuration')),
t AS (SELECT DISTINCT t.itemid, t.clock, t.ns, t.value, i.host, i.item_name
      FROM history_text t JOIN i ON i.itemid = t.itemid)
SELECT host, item_name, CAST(to_timestamp(clock) AS DATE) AS day, count(*) AS samples,
       count(*) FILTER (WHERE coalesce(CASE WHEN json_valid(value) THEN json_type(value) END, '') <>
           CASE WHEN item_name LIKE 'PostgreSQL:%' THEN 'ARRAY' ELSE 'OBJECT' END) AS failures
FROM t GROUP BY ALL
