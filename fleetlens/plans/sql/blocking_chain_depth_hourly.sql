WITH RECURSIVE l AS (SELECT DISTINCT * FROM lock_snapshots),
s AS (SELECT DISTINCT * FROM activity_snapshots),
p AS (
  SELECT DISTINCT w.host, w.snapshot_ts, w.pid AS src, h.pid AS dst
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
  JOIN s a ON a.host = p.host AND a.snapshot_ts = p.snapshot_ts AND a.pid = p.src
  JOIN s b ON b.host = p.host AND b.snapshot_ts = p.snapshot_ts AND b.pid = p.dst),
r(host, snapshot_ts, start, node, depth) AS (
  SELECT host, snapshot_ts, src, dst, 1 FROM e
  UNION
  SELECT r.host, r.snapshot_ts, r.start, e.dst, r.depth + 1
  FROM r JOIN e ON e.host = r.host AND e.snapshot_ts = r.snapshot_ts AND e.src = r.node
  WHERE r.depth < 64),
m AS (SELECT host, snapshot_ts, start, node, min(depth) AS depth FROM r GROUP BY ALL),
rb AS (SELECT host, snapshot_ts, start AS blocked_pid, node AS root_pid, depth
FROM m
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.host = m.host AND e.snapshot_ts = m.snapshot_ts
                                     AND e.src = m.node)),
b AS (SELECT host, snapshot_ts, blocked_pid, max(depth) AS depth FROM rb GROUP BY ALL),
x AS (SELECT host, date_trunc('hour', snapshot_ts) AS hour, CAST(max(depth) AS INTEGER) AS max_depth,
             count(*) AS blocked_sessions FROM b GROUP BY ALL),
y AS (SELECT host, date_trunc('hour', snapshot_ts) AS hour, count(*) AS root_blockers
      FROM (SELECT DISTINCT host, snapshot_ts, root_pid FROM rb) GROUP BY ALL)
SELECT x.host, x.hour, x.max_depth, x.blocked_sessions, y.root_blockers
FROM x JOIN y USING (host, hour)
