WITH i AS (
  SELECT c.itemid, h.name AS host FROM item_catalog c JOIN hosts h ON h.hostid = c.hostid
  WHERE c.name = 'PostgreSQL: pg_stat_statements dump'),
t AS (SELECT t.itemid, t.clock, t.ns, t.value, i.host FROM history_text t JOIN i ON i.itemid = t.itemid),
n AS (SELECT host, max(clock) AS now FROM t GROUP BY host),
d AS (SELECT t.*, n.now FROM t JOIN n ON n.host = t.host
      WHERE t.clock > n.now - 600 AND t.clock <= n.now
      QUALIFY row_number() OVER (PARTITION BY t.host ORDER BY t.clock DESC, t.ns DESC, t.value DESC) = 1),
v AS (SELECT * FROM d WHERE CASE WHEN json_valid(value) THEN json_type(value) END = 'ARRAY'),
e AS (SELECT v.host, v.now, json_extract(v.value, '$[' || r.pos || ']') AS el
      FROM v, range(CAST(json_array_length(v.value) AS BIGINT)) AS r(pos)),
f AS (SELECT host, lower(replace(json_extract_string(el, '$.query'), chr(304), 'i' || chr(775))) AS query,
             TRY_CAST(json_extract(el, '$.calls') AS DOUBLE) AS calls,
             TRY_CAST(json_extract(el, '$.min_calls') AS DOUBLE) AS min_calls,
             TRY_CAST(json_extract(el, '$.avg_calls') AS DOUBLE) AS avg_calls,
             TRY_CAST(json_extract(el, '$.max_calls') AS DOUBLE) AS max_calls,
             TRY_CAST(json_extract(el, '$.rows_ret') AS DOUBLE) AS rows_ret,
             TRY_CAST(json_extract(el, '$.total_time') AS DOUBLE) AS total_time,
             TRY_CAST(json_extract(el, '$.percentage_cpu') AS DOUBLE) AS percentage_cpu
      FROM e WHERE json_type(el) = 'OBJECT'),
k AS (SELECT host, query, CAST(round(CAST(CAST(calls AS VARCHAR) AS DECIMAL(38,18)), 0) AS BIGINT) AS calls, CAST(round(CAST(CAST(min_calls AS VARCHAR) AS DECIMAL(38,18)), 0) AS BIGINT) AS minimum,
             CAST(round(CAST(CAST(max_calls AS VARCHAR) AS DECIMAL(38,18)), 0) AS BIGINT) AS maximum, CAST(round(CAST(CAST(avg_calls AS VARCHAR) AS DECIMAL(38,18)), 0) AS BIGINT) AS average,
             CAST(round(CAST(CAST(rows_ret AS VARCHAR) AS DECIMAL(38,18)), 0) AS BIGINT) AS rows_returned, CAST(round(CAST(CAST(total_time AS VARCHAR) AS DECIMAL(38,18)), 0) AS BIGINT) AS total,
             CAST(round(CAST(CAST(percentage_cpu AS VARCHAR) AS DECIMAL(38,18)), 0) AS BIGINT) AS cpu
      FROM f WHERE query <> '' AND (query LIKE 'select%' OR query LIKE 'with%' OR query LIKE 'update%' OR query LIKE 'delete%' OR query LIKE 'insert%' OR query LIKE 'drop%' OR query LIKE 'create%') AND calls IS NOT NULL AND min_calls IS NOT NULL AND avg_calls IS NOT NULL AND max_calls IS NOT NULL AND rows_ret IS NOT NULL AND total_time IS NOT NULL AND percentage_cpu IS NOT NULL)
SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY calls DESC, query) AS INTEGER) AS rank,
       query, calls, minimum, maximum, average, rows_returned, total, cpu
FROM k QUALIFY rank <= 50
