WITH RECURSIVE l AS (SELECT DISTINCT * FROM lock_snapshots),
s AS (SELECT DISTINCT * FROM activity_snapshots),
p AS (
  SELECT DISTINCT w.host, w.snapshot_ts, w.pid AS blocked, h.pid AS blocking
  FROM l w JOIN l h
    ON w.host = h.host AND w.snapshot_ts = h.snapshot_ts AND w.locktype = h.locktype
   AND w.database IS NOT DISTINCT FROM h.database AND w.relation IS NOT DISTINCT FROM h.relation
   AND w.page IS NOT DISTINCT FROM h.page AND w.tuple IS NOT DISTINCT FROM h.tuple
   AND w.virtualxid IS NOT DISTINCT FROM h.virtualxid
   AND w.transactionid IS NOT DISTINCT FROM h.transactionid
   AND w.classid IS NOT DISTINCT FROM h.classid AND w.objid IS NOT DISTINCT FROM h.objid
   AND w.objsubid IS NOT DISTINCT FROM h.objsubid
   AND h.pid IS NOT NULL AND h.granted AND w.pid <> h.pid
  JOIN s a ON a.host = w.host AND a.snapshot_ts = w.snapshot_ts AND a.pid = w.pid
  JOIN s b ON b.host = h.host AND b.snapshot_ts = h.snapshot_ts AND b.pid = h.pid
  WHERE NOT w.granted),
reach AS (
  SELECT host, snapshot_ts, blocking AS pid, blocked FROM p
  UNION
  SELECT r.host, r.snapshot_ts, r.pid, p.blocked FROM reach r
  JOIN p ON p.host = r.host AND p.snapshot_ts = r.snapshot_ts AND p.blocking = r.blocked)
SELECT host, snapshot_ts, pid, usename, datname, application_name, state,
       (epoch_us(snapshot_ts) - epoch_us(state_change)) / 1e6 AS idle_s,
       (epoch_us(snapshot_ts) - epoch_us(xact_start)) / 1e6 AS xact_age_s, query,
       (SELECT count(*) FROM p WHERE p.host = s.host AND p.snapshot_ts = s.snapshot_ts
                                 AND p.blocking = s.pid) AS blocked_direct,
       (SELECT count(*) FROM reach r WHERE r.host = s.host AND r.snapshot_ts = s.snapshot_ts
                                       AND r.pid = s.pid AND r.blocked <> s.pid) AS blocked_total
FROM s
WHERE state IN ('idle in transaction', 'idle in transaction (aborted)')
  AND epoch_us(snapshot_ts) - epoch_us(state_change) > 60000000
