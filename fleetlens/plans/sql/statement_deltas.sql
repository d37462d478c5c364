WITH s AS (SELECT DISTINCT * FROM statement_snapshots),
p AS (
  SELECT *, lag(snapshot_ts) OVER w AS prev_ts, lag(calls) OVER w AS prev_calls,
         lag(rows) OVER w AS prev_rows, lag(total_exec_time) OVER w AS prev_total
  FROM s WINDOW w AS (PARTITION BY host, userid, dbid, queryid ORDER BY snapshot_ts))
SELECT host, userid, dbid, queryid, snapshot_ts, prev_ts AS prev_snapshot_ts, query,
       (epoch_us(snapshot_ts) - epoch_us(prev_ts)) / 1e6 AS interval_s,
       calls - prev_calls AS calls, rows - prev_rows AS rows,
       total_exec_time - prev_total AS total_exec_time
FROM p WHERE prev_ts IS NOT NULL AND calls >= prev_calls
