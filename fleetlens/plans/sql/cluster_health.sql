WITH p AS (SELECT DISTINCT * FROM node_polls),
h AS (
  SELECT host, clock,
    CAST(CASE WHEN error IS NULL THEN CASE WHEN state = 'running' THEN 1 ELSE 0 END END AS INTEGER) AS state,
    CASE WHEN error IS NULL THEN role END AS role,
    CAST(CASE WHEN error IS NULL THEN CAST(cluster_unlocked AS INTEGER) END AS INTEGER) AS cluster_unlocked,
    CASE WHEN error IS NULL THEN patroni.scope END AS scope,
    CASE WHEN error IS NULL THEN patroni.version END AS version,
    CAST(CASE WHEN error IS NULL THEN coalesce(len(members), 0) END AS INTEGER) AS visible_members,
    CAST(CASE WHEN error IS NULL THEN coalesce(len(members), 0)
              - coalesce(len(list_filter(members, lambda m: m.reachable)), 0) END AS INTEGER) AS failed_members,
    CAST(CASE WHEN error IS NULL THEN 1 ELSE 0 END AS INTEGER) AS monitoring_state,
    CASE WHEN error IS NULL THEN '' ELSE left(replace(replace(error, '''', ''), chr(10), ''), 255) END AS monitoring_error
  FROM p)
SELECT * FROM h
