WITH s AS (SELECT DISTINCT * FROM activity_snapshots)
SELECT host, snapshot_ts, CAST(floor(epoch_us(snapshot_ts) / 1000000) AS BIGINT) AS clock,
       count(state) AS value
FROM s GROUP BY host, snapshot_ts
