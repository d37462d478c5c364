WITH i AS (
  SELECT c.itemid, h.name AS host FROM item_catalog c JOIN hosts h ON h.hostid = c.hostid
  WHERE c.name = 'PostgreSQL: pg_stat_activity dump'),
v AS (SELECT t.clock, t.value, i.host FROM history_text t JOIN i ON i.itemid = t.itemid
      WHERE CASE WHEN json_valid(value) THEN json_type(value) END = 'ARRAY'),
e AS (SELECT v.host, v.clock, json_extract(v.value, '$[' || r.pos || ']') AS el
      FROM v, range(CAST(json_array_length(v.value) AS BIGINT)) AS r(pos)),
u AS (SELECT host, clock, json_extract_string(el, '$.datname') AS datname,
             json_extract_string(el, '$.query') AS query,
             TRY_CAST(json_extract_string(el, '$.query_start') AS TIMESTAMPTZ) AS query_start,
             TRY_CAST(json_extract(el, '$.duration') AS DOUBLE) AS duration
      FROM e WHERE json_type(el) = 'OBJECT')
SELECT host, datname, query, query_start, min(clock) AS first_seen, max(clock) AS last_seen,
       count(DISTINCT clock) AS dumps, max(duration) AS duration_s
FROM u WHERE query_start IS NOT NULL AND query <> '' GROUP BY host, datname, query, query_start
