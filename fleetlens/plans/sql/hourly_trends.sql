WITH d AS (SELECT DISTINCT itemid, clock, ns, value FROM history)
SELECT itemid, clock - clock % 3600 AS clock, count(*) AS num, min(value) AS value_min,
       avg(value) AS value_avg, max(value) AS value_max
FROM d GROUP BY itemid, clock - clock % 3600
