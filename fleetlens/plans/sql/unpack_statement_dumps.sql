WITH i AS (
  SELECT c.itemid, h.name AS host FROM item_catalog c JOIN hosts h ON h.hostid = c.hostid
  WHERE c.name = 'PostgreSQL: pg_stat_statements dump'),
t AS (SELECT DISTINCT t.itemid, t.clock, t.ns, t.value, i.host
      FROM history_text t JOIN i ON i.itemid = t.itemid),
v AS (SELECT * FROM t WHERE CASE WHEN json_valid(value) THEN json_type(value) END = 'ARRAY'),
e AS (SELECT v.host, v.itemid, v.clock, v.ns, r.pos, json_extract(v.value, '$[' || r.pos || ']') AS el
      FROM v, range(CAST(json_array_length(v.value) AS BIGINT)) AS r(pos)),
o AS (SELECT *, (json_extract(el, '$._min') IS NOT NULL OR json_extract(el, '$._avg') IS NOT NULL
                 OR json_extract(el, '$._max') IS NOT NULL OR json_extract(el, '$._rows') IS NOT NULL
                 OR json_extract(el, '$._time') IS NOT NULL OR json_extract(el, '$._cpu') IS NOT NULL) AS is_a
      FROM e WHERE json_type(el) = 'OBJECT')
SELECT host, itemid, clock, ns, CAST(pos AS INTEGER) AS pos, CASE WHEN is_a THEN 'a' ELSE 'b' END AS layout,
       json_extract_string(el, '$.query') AS query,
       TRY_CAST(json_extract(el, '$.calls') AS DOUBLE) AS calls,
       TRY_CAST(json_extract(el, CASE WHEN is_a THEN '$._min' ELSE '$.min_calls' END) AS DOUBLE) AS "min",
       TRY_CAST(json_extract(el, CASE WHEN is_a THEN '$._avg' ELSE '$.avg_calls' END) AS DOUBLE) AS "avg",
       TRY_CAST(json_extract(el, CASE WHEN is_a THEN '$._max' ELSE '$.max_calls' END) AS DOUBLE) AS "max",
       TRY_CAST(json_extract(el, CASE WHEN is_a THEN '$._rows' ELSE '$.rows_ret' END) AS DOUBLE) AS "rows",
       TRY_CAST(json_extract(el, CASE WHEN is_a THEN '$._time' ELSE '$.total_time' END) AS DOUBLE) AS total,
       TRY_CAST(json_extract(el, CASE WHEN is_a THEN '$._cpu' ELSE '$.percentage_cpu' END) AS DOUBLE) AS cpu
FROM o
