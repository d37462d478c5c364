WITH s AS (SELECT DISTINCT * FROM activity_snapshots)
SELECT host, snapshot_ts, count(state) AS sessions FROM s GROUP BY host, snapshot_ts
