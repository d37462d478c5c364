WITH p AS (SELECT DISTINCT * FROM node_polls WHERE error IS NULL),
s AS (
  SELECT host, 'visible_members' AS key, clock, CAST(coalesce(len(members), 0) AS VARCHAR) AS value FROM p
  UNION ALL
  SELECT host, 'config', clock, config FROM p WHERE config IS NOT NULL),
l AS (SELECT *, lag(value) OVER (PARTITION BY host, key ORDER BY clock) AS prev_value FROM s)
SELECT host, key, clock, prev_value, value FROM l WHERE prev_value IS NOT NULL AND prev_value <> value
