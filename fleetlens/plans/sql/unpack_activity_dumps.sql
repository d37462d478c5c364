WITH i AS (
  SELECT c.itemid, h.name AS host FROM item_catalog c JOIN hosts h ON h.hostid = c.hostid
  WHERE c.name = 'PostgreSQL: pg_stat_activity dump'),
t AS (SELECT DISTINCT t.itemid, t.clock, t.ns, t.value, i.host
      FROM history_text t JOIN i ON i.itemid = t.itemid),
v AS (SELECT * FROM t WHERE CASE WHEN json_valid(value) THEN json_type(value) END = 'ARRAY'),
e AS (SELECT v.host, v.itemid, v.clock, v.ns, r.pos, json_extract(v.value, '$[' || r.pos || ']') AS el
      FROM v, range(CAST(json_array_length(v.value) AS BIGINT)) AS r(pos))
SELECT host, itemid, clock, ns, CAST(pos AS INTEGER) AS pos,
       json_extract_string(el, '$.datname') AS datname,
       TRY_CAST(json_extract(el, '$.duration') AS DOUBLE) AS duration,
       json_extract_string(el, '$.query') AS query,
       TRY_CAST(json_extract_string(el, '$.query_start') AS TIMESTAMPTZ) AS query_start
FROM e WHERE json_type(el) = 'OBJECT'
