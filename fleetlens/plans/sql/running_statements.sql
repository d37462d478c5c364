WITH s AS (SELECT DISTINCT * FROM activity_snapshots)
SELECT host, snapshot_ts, pid, datname,
       (epoch_us(snapshot_ts) - epoch_us(query_start)) / 1e6 AS duration_s, query, query_start
FROM s
WHERE lower(query) LIKE 'select%' OR lower(query) LIKE 'with%' OR lower(query) LIKE 'insert%'
   OR lower(query) LIKE 'update%' OR lower(query) LIKE 'delete%' OR lower(query) LIKE 'create%'
