WITH s AS (SELECT DISTINCT * FROM activity_snapshots),
g AS (SELECT host, snapshot_ts, datname, usename, state, count(*) AS count
      FROM s GROUP BY ALL)
SELECT host, snapshot_ts, datname, usename, state, count,
       CAST(row_number() OVER (PARTITION BY host, snapshot_ts
            ORDER BY count DESC, datname NULLS FIRST, usename NULLS FIRST,
                     state NULLS FIRST) AS INTEGER) AS rank
FROM g
