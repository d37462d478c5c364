WITH s AS (SELECT DISTINCT * FROM statement_snapshots),
p AS (
  SELECT *, lag(snapshot_ts) OVER w AS prev_ts, lag(calls) OVER w AS prev_calls,
         lag(total_exec_time) OVER w AS prev_total
  FROM s WINDOW w AS (PARTITION BY host, userid, dbid, queryid ORDER BY snapshot_ts)),
d AS (SELECT host, userid, dbid, queryid, snapshot_ts, query, calls - prev_calls AS calls,
             (total_exec_time - prev_total) / nullif(calls - prev_calls, 0) AS mean_ms
      FROM p WHERE prev_ts IS NOT NULL AND calls >= prev_calls),
r AS (SELECT *, lag(mean_ms) OVER w AS prev_mean_ms, lag(calls) OVER w AS prev_calls
      FROM d WINDOW w AS (PARTITION BY host, userid, dbid, queryid ORDER BY snapshot_ts))
SELECT host, userid, dbid, queryid, snapshot_ts, query, prev_mean_ms, mean_ms,
       mean_ms / prev_mean_ms AS ratio, calls
FROM r WHERE calls >= 10 AND prev_calls >= 10 AND prev_mean_ms > 0 AND mean_ms >= prev_mean_ms * 2.0
