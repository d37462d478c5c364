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
  FROM p),
agent_down_ev AS (SELECT host, clock, max(state) OVER (PARTITION BY host ORDER BY clock RANGE BETWEEN 299 PRECEDING AND CURRENT ROW) = 0 AS flag
       FROM h WHERE state IS NOT NULL),
agent_down_t AS (SELECT *, coalesce(lag(flag) OVER (PARTITION BY host ORDER BY clock), false) AS pf FROM agent_down_ev),
agent_down_tr AS (SELECT host, clock, flag FROM agent_down_t WHERE flag <> pf),
agent_down_pr AS (SELECT host, clock AS start, lead(clock) OVER (PARTITION BY host ORDER BY clock) AS "end", flag FROM agent_down_tr),
monitoring_broken_ev AS (SELECT host, clock, max(monitoring_state) OVER (PARTITION BY host ORDER BY clock RANGE BETWEEN 299 PRECEDING AND CURRENT ROW) = 0 AS flag
       FROM h),
monitoring_broken_t AS (SELECT *, coalesce(lag(flag) OVER (PARTITION BY host ORDER BY clock), false) AS pf FROM monitoring_broken_ev),
monitoring_broken_tr AS (SELECT host, clock, flag FROM monitoring_broken_t WHERE flag <> pf),
monitoring_broken_pr AS (SELECT host, clock AS start, lead(clock) OVER (PARTITION BY host ORDER BY clock) AS "end", flag FROM monitoring_broken_tr),
member_db_unreachable_ev AS (SELECT host, clock, min(failed_members) OVER (PARTITION BY host ORDER BY clock RANGE BETWEEN 959 PRECEDING AND CURRENT ROW) > 0 AS flag
       FROM h WHERE failed_members IS NOT NULL),
member_db_unreachable_t AS (SELECT *, coalesce(lag(flag) OVER (PARTITION BY host ORDER BY clock), false) AS pf FROM member_db_unreachable_ev),
member_db_unreachable_tr AS (SELECT host, clock, flag FROM member_db_unreachable_t WHERE flag <> pf),
member_db_unreachable_pr AS (SELECT host, clock AS start, lead(clock) OVER (PARTITION BY host ORDER BY clock) AS "end", flag FROM member_db_unreachable_tr),
members_changed_ev AS (SELECT host, clock, coalesce(lag(visible_members) OVER (PARTITION BY host ORDER BY clock) <> visible_members, false) AS flag
       FROM h WHERE visible_members IS NOT NULL),
members_changed_t AS (SELECT *, coalesce(lag(flag) OVER (PARTITION BY host ORDER BY clock), false) AS pf FROM members_changed_ev),
members_changed_tr AS (SELECT host, clock, flag FROM members_changed_t WHERE flag <> pf),
members_changed_pr AS (SELECT host, clock AS start, lead(clock) OVER (PARTITION BY host ORDER BY clock) AS "end", flag FROM members_changed_tr),
config_changed_p AS (SELECT DISTINCT host, clock, config FROM node_polls WHERE config IS NOT NULL),
config_changed_ev AS (SELECT host, clock, coalesce(lag(config) OVER (PARTITION BY host ORDER BY clock) <> config, false) AS flag FROM config_changed_p),
config_changed_t AS (SELECT *, coalesce(lag(flag) OVER (PARTITION BY host ORDER BY clock), false) AS pf FROM config_changed_ev),
config_changed_tr AS (SELECT host, clock, flag FROM config_changed_t WHERE flag <> pf),
config_changed_pr AS (SELECT host, clock AS start, lead(clock) OVER (PARTITION BY host ORDER BY clock) AS "end", flag FROM config_changed_tr),
c AS (SELECT DISTINCT host, clock FROM node_polls),
n AS (SELECT host, clock, lead(clock) OVER (PARTITION BY host ORDER BY clock) AS nx FROM c),
nd AS (
  SELECT host, clock + 600 AS start, nx AS "end" FROM n WHERE nx - clock > 600
  UNION ALL
  SELECT host, max(clock) + 600, CAST(NULL AS BIGINT) FROM c GROUP BY host
  HAVING (SELECT max(clock) FROM node_polls) - max(clock) >= 600),
allp AS (
  SELECT host, 'agent_down' AS rule, start, "end", 'HIGH' AS priority, 'Operations-DBA' AS team FROM agent_down_pr WHERE flag
  UNION ALL
  SELECT host, 'monitoring_broken' AS rule, start, "end", 'HIGH' AS priority, 'Operations-Monitoring' AS team FROM monitoring_broken_pr WHERE flag
  UNION ALL
  SELECT host, 'member_db_unreachable' AS rule, start, "end", 'AVERAGE' AS priority, 'Operations-DBA' AS team FROM member_db_unreachable_pr WHERE flag
  UNION ALL
  SELECT host, 'members_changed' AS rule, start, "end", 'HIGH' AS priority, 'Operations-DBA' AS team FROM members_changed_pr WHERE flag
  UNION ALL
  SELECT host, 'config_changed' AS rule, start, "end", 'INFO' AS priority, 'Operations-DBA' AS team FROM config_changed_pr WHERE flag
  UNION ALL
  SELECT host, 'no_node_data', start, "end", 'HIGH', 'Operations-DBA' FROM nd),
anc(rule, ancestor) AS (VALUES ('config_changed', 'no_node_data'), ('config_changed', 'monitoring_broken'),
  ('agent_down', 'no_node_data'), ('agent_down', 'monitoring_broken'),
  ('members_changed', 'no_node_data'), ('members_changed', 'monitoring_broken'),
  ('member_db_unreachable', 'no_node_data'), ('member_db_unreachable', 'monitoring_broken'),
  ('no_node_data', 'monitoring_broken')),
final AS (
SELECT x.host, x.rule, x.start, x."end", x.priority, x.team,
       EXISTS (SELECT 1 FROM anc JOIN allp a ON a.rule = anc.ancestor
               WHERE anc.rule = x.rule AND a.host = x.host AND a.start <= x.start
                 AND (a."end" IS NULL OR x.start < a."end")) AS suppressed
FROM allp x),
g AS (SELECT host, rule, CAST(to_timestamp(start) AS DATE) AS day, count(*) AS problems,
             count("end") AS closed, median(CAST("end" - start AS DOUBLE)) AS median_length_s
      FROM final GROUP BY ALL)
SELECT * FROM g
