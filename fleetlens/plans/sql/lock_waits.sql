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
   AND h.pid IS NOT NULL AND w.pid <> h.pid
  WHERE NOT w.granted AND w.pid IS NOT NULL)
SELECT p.host, p.snapshot_ts,
       p.blocked_pid, a.usename AS blocked_user, a.client_addr AS blocked_client_addr,
       a.client_hostname AS blocked_client_hostname, a.client_port AS blocked_client_port,
       a.application_name AS blocked_application_name,
       a.wait_event_type AS blocked_wait_event_type, a.wait_event AS blocked_wait_event,
       a.query AS blocked_statement, a.xact_start AS blocked_xact_start,
       p.blocking_pid, b.usename AS blocking_user, b.client_addr AS blocking_user_addr,
       b.client_hostname AS blocking_client_hostname, b.client_port AS blocking_client_port,
       b.application_name AS blocking_application_name,
       b.wait_event_type AS blocking_wait_event_type, b.wait_event AS blocking_wait_event,
       b.query AS current_statement_in_blocking_process, b.xact_start AS blocking_xact_start
FROM p
JOIN s a ON a.host = p.host AND a.snapshot_ts = p.snapshot_ts AND a.pid = p.blocked_pid
JOIN s b ON b.host = p.host AND b.snapshot_ts = p.snapshot_ts AND b.pid = p.blocking_pid
