WITH l AS (SELECT DISTINCT * FROM lock_snapshots),
s AS (SELECT DISTINCT * FROM activity_snapshots),
p AS (
  SELECT DISTINCT w.host, w.snapshot_ts, w.pid AS blocked_pid, h.pid AS blocking_pid
  FROM l w JOIN l h
    ON w.host = h.host AND w.snapshot_ts = h.snapshot_ts AND w.locktype = h.locktype
   AND w.database IS NOT DISTINCT FROM h.database AND w.relation IS NOT DISTINCT FROM h.relation
   AND w.page IS NOT DISTINCT FROM h.page AND w.tuple IS NOT DISTINCT FROM h.tuple
   AND w.virtualxid IS NOT DISTINCT FROM h.virtualxid
   AND w.transactionid IS NOT DISTINCT FROM h.transactionid
   AND w.classid IS NOT DISTINCT FROM h.classid AND w.objid IS NOT DISTINCT FROM h.objid
   AND w.objsubid IS NOT DISTINCT FROM h.objsubid
   AND h.pid IS NOT NULL AND h.granted AND w.pid <> h.pid
  WHERE NOT w.granted AND w.pid IS NOT NULL),
e AS (
  SELECT p.* FROM p
  JOIN s a ON a.host = p.host AND a.snapshot_ts = p.snapshot_ts AND a.pid = p.blocked_pid
  JOIN s b ON b.host = p.host AND b.snapshot_ts = p.snapshot_ts AND b.pid = p.blocking_pid),
snaps AS (SELECT host, date_trunc('hour', snapshot_ts) AS hour, count(DISTINCT snapshot_ts) AS snapshots
          FROM s GROUP BY ALL),
w AS (SELECT host, snapshot_ts, count(DISTINCT blocked_pid) AS waiting FROM e GROUP BY ALL),
wh AS (SELECT host, date_trunc('hour', snapshot_ts) AS hour, count(*) AS snapshots_with_waits,
              CAST(sum(waiting) AS BIGINT) AS waiting, max(waiting) AS max_waiting FROM w GROUP BY ALL)
SELECT snaps.host, snaps.hour, snaps.snapshots,
       coalesce(wh.snapshots_with_waits, 0) AS snapshots_with_waits,
       coalesce(wh.waiting, 0) AS waiting, coalesce(wh.max_waiting, 0) AS max_waiting
FROM snaps LEFT JOIN wh ON wh.host = snaps.host AND wh.hour = snaps.hour
