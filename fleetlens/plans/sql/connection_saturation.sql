WITH s AS (SELECT DISTINCT * FROM activity_snapshots),
c AS (SELECT host, snapshot_ts, count(*) FILTER (WHERE backend_type = 'client backend') AS connections
      FROM s GROUP BY host, snapshot_ts)
SELECT host, snapshot_ts, connections, 100.0 * connections / 110 AS used_pct,
       100.0 * connections / 110 > 90 AS breach
FROM c
