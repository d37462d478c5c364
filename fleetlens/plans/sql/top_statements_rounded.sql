WITH s AS (SELECT DISTINCT * FROM statement_snapshots),
r AS (
  SELECT *, sum(total_exec_time) OVER (PARTITION BY host, snapshot_ts) AS st,
         row_number() OVER (PARTITION BY host, snapshot_ts
                            ORDER BY total_exec_time DESC, queryid, userid, dbid) AS rk
  FROM s)
SELECT host, snapshot_ts, CAST(rk AS INTEGER) AS rank, query, calls,
       CAST(round(round(CAST(CAST(min_exec_time AS VARCHAR) AS DECIMAL(38,18)), 2), 0) AS BIGINT) AS min_calls,
       CAST(round(round(CAST(CAST(mean_exec_time AS VARCHAR) AS DECIMAL(38,18)), 2), 0) AS BIGINT) AS avg_calls,
       CAST(round(round(CAST(CAST(max_exec_time AS VARCHAR) AS DECIMAL(38,18)), 2), 0) AS BIGINT) AS max_calls,
       CASE WHEN calls <> 0 THEN CAST(trunc(rows / calls) AS BIGINT) END AS rows_ret,
       CAST(round(round(CAST(CAST(total_exec_time AS VARCHAR) AS DECIMAL(38,18)), 2), 0) AS BIGINT) AS total_time,
       CASE WHEN st <> 0 THEN CAST(round(round(CAST(CAST(total_exec_time * 100.0 / st AS VARCHAR) AS DECIMAL(38,18)), 2), 0) AS BIGINT) END AS percentage_cpu
FROM r WHERE rk <= 50
