WITH c AS (SELECT DISTINCT host, clock FROM node_polls),
n AS (SELECT host, clock, lead(clock) OVER (PARTITION BY host ORDER BY clock) AS nx FROM c),
nd AS (
  SELECT host, clock + 600 AS start, nx AS "end" FROM n WHERE nx - clock > 600
  UNION ALL
  SELECT host, max(clock) + 600, CAST(NULL AS BIGINT) FROM c GROUP BY host
  HAVING (SELECT max(clock) FROM node_polls) - max(clock) >= 600)
SELECT host, start, "end" FROM nd
