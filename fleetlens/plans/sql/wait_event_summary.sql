WITH s AS (SELECT DISTINCT * FROM activity_snapshots),
p AS (SELECT host, snapshot_ts, wait_event_type, wait_event, count(*) AS n
      FROM s WHERE state IS NOT NULL AND wait_event IS NOT NULL GROUP BY ALL)
SELECT host, date_trunc('hour', snapshot_ts) AS hour, wait_event_type, wait_event,
       CAST(sum(n) AS BIGINT) AS sessions, count(*) AS snapshots, max(n) AS max_in_snapshot
FROM p GROUP BY ALL
