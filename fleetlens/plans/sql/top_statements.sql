WITH s AS (SELECT DISTINCT * FROM statement_snapshots),
r AS (
  SELECT *, sum(total_exec_time) OVER (PARTITION BY host, snapshot_ts) AS st,
         row_number() OVER (PARTITION BY host, snapshot_ts
                            ORDER BY total_exec_time DESC, queryid, userid, dbid) AS rk
  FROM s)
SELECT host, snapshot_ts, CAST(rk AS INTEGER) AS rank, userid, dbid, queryid, query, calls,
       round_even(min_exec_time, 0) AS min_ms, round_even(mean_exec_time, 0) AS avg_ms,
       round_even(max_exec_time, 0) AS max_ms,
       CASE WHEN calls <> 0 THEN CAST(trunc(rows / calls) AS BIGINT) END AS rows_per_call,
       round_even(total_exec_time, 0) AS total_ms,
       CASE WHEN st <> 0 THEN total_exec_time * 100.0 / st END AS cpu_pct
FROM r WHERE rk <= 50
