WITH i AS (
  SELECT c.itemid, h.name AS host FROM item_catalog c JOIN hosts h ON h.hostid = c.hostid
  WHERE c.name = 'PostgreSQL: pg_stat_activity dump'),
t AS (SELECT t.itemid, t.clock, t.ns, t.value, i.host FROM history_text t JOIN i ON i.itemid = t.itemid),
n AS (SELECT host, max(clock) AS now FROM t GROUP BY host),
d AS (SELECT t.*, n.now FROM t JOIN n ON n.host = t.host
      WHERE t.clock > n.now - 600 AND t.clock <= n.now
      QUALIFY row_number() OVER (PARTITION BY t.host ORDER BY t.clock DESC, t.ns DESC, t.value DESC) = 1),
v AS (SELECT * FROM d WHERE CASE WHEN json_valid(value) THEN json_type(value) END = 'ARRAY'),
e AS (SELECT v.host, v.now, json_extract(v.value, '$[' || r.pos || ']') AS el
      FROM v, range(CAST(json_array_length(v.value) AS BIGINT)) AS r(pos)),
f AS (SELECT host, now, lower(replace(json_extract_string(el, '$.query'), chr(304), 'i' || chr(775))) AS query,
             lower(replace(json_extract_string(el, '$.datname'), chr(304), 'i' || chr(775))) AS datname,
             TRY_CAST(json_extract_string(el, '$.query_start') AS TIMESTAMPTZ) AS qs
      FROM e WHERE json_type(el) = 'OBJECT'),
k AS (SELECT host, query, (now * 1000000 - epoch_us(qs)) / 1e6 AS duration FROM f
      WHERE query <> '' AND (query LIKE 'select%' OR query LIKE 'with%' OR query LIKE 'update%' OR query LIKE 'delete%' OR query LIKE 'insert%' OR query LIKE 'drop%' OR query LIKE 'create%') AND qs IS NOT NULL AND datname IS NOT NULL AND datname <> '')
SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY duration DESC, query) AS INTEGER) AS rank,
       query, duration
FROM k QUALIFY rank <= 50
