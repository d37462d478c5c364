WITH s AS (SELECT DISTINCT * FROM statement_snapshots),
d AS (SELECT DISTINCT host, snapshot_ts, query, total_exec_time, calls, mean_exec_time
      FROM s WHERE lower(query) NOT IN ('begin', 'commit', 'end', 'rollback', 'set')),
r AS (
  SELECT *, sum(total_exec_time) OVER (PARTITION BY host, snapshot_ts) AS st,
         row_number() OVER (PARTITION BY host, snapshot_ts
                            ORDER BY mean_exec_time DESC, query, total_exec_time, calls) AS rk
  FROM d)
SELECT host, snapshot_ts, CAST(rk AS INTEGER) AS rank,
       CASE WHEN st <> 0 THEN CAST(round(CAST(CAST(total_exec_time * 100.0 / st AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS percent,
       round_even(total_exec_time, 0) AS total, calls,
       CAST(round(CAST(CAST(mean_exec_time AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean,
       lower(query) AS query
FROM r WHERE rk <= 50
