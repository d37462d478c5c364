WITH s AS (SELECT DISTINCT * FROM activity_snapshots),
r AS (
  SELECT host, snapshot_ts, pid,
         (epoch_us(snapshot_ts) - epoch_us(query_start)) / 1e6 AS runtime_s,
         datname, usename, wait_event, wait_event_type, query
  FROM s WHERE state IS NOT NULL AND state <> 'idle')
SELECT host, snapshot_ts, pid,
       CAST(row_number() OVER (PARTITION BY host, snapshot_ts
                               ORDER BY runtime_s DESC NULLS FIRST, pid) AS INTEGER) AS rank,
       runtime_s, datname, usename, wait_event, wait_event_type, query
FROM r
