WITH p AS (SELECT DISTINCT host, clock, config FROM node_polls WHERE config IS NOT NULL),
ev AS (SELECT host, clock, coalesce(lag(config) OVER (PARTITION BY host ORDER BY clock) <> config, false) AS flag FROM p),
t AS (SELECT *, coalesce(lag(flag) OVER (PARTITION BY host ORDER BY clock), false) AS pf FROM ev),
tr AS (SELECT host, clock, flag FROM t WHERE flag <> pf),
pr AS (SELECT host, clock AS start, lead(clock) OVER (PARTITION BY host ORDER BY clock) AS "end", flag FROM tr)
SELECT host, start, "end" FROM pr WHERE flag
