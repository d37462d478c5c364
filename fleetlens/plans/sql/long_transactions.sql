WITH s AS (SELECT DISTINCT * FROM activity_snapshots),
a AS (
  SELECT host, snapshot_ts, pid, usename, datname, state,
         (epoch_us(snapshot_ts) - epoch_us(xact_start)) / 1e6 AS xact_age_s,
         CASE WHEN state = 'active'
              THEN (epoch_us(snapshot_ts) - epoch_us(query_start)) / 1e6 END AS query_age_s,
         query
  FROM s WHERE state IS NOT NULL)
SELECT * FROM a WHERE xact_age_s > 18000 OR query_age_s > 18000
