WITH s AS (SELECT DISTINCT * FROM statement_snapshots),
p AS (
  SELECT *, lag(snapshot_ts) OVER w AS prev_ts, lag(calls) OVER w AS prev_calls,
         lag(total_exec_time) OVER w AS prev_total
  FROM s WINDOW w AS (PARTITION BY host, userid, dbid, queryid ORDER BY snapshot_ts)),
d AS (SELECT host, CAST(snapshot_ts AS DATE) AS day, query, calls - prev_calls AS calls,
             total_exec_time - prev_total AS total_exec_time
      FROM p WHERE prev_ts IS NOT NULL AND calls >= prev_calls
        AND query <> '<insufficient privilege>'),
g AS (SELECT day, query, CAST(sum(calls) AS BIGINT) AS calls, sum(total_exec_time) AS total_exec_time,
             count(DISTINCT host) AS hosts FROM d GROUP BY day, query)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY total_exec_time DESC, query) AS INTEGER) AS rank,
       query, calls, total_exec_time, hosts
FROM g QUALIFY rank <= 50
