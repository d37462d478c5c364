WITH s AS (SELECT DISTINCT * FROM activity_snapshots),
t AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY host, snapshot_ts ORDER BY pid) AS INTEGER) AS id
  FROM s)
SELECT host, snapshot_ts, id, datid, datname, pid, leader_pid, usesysid, usename,
       application_name, client_addr, client_hostname, client_port,
       regexp_replace(regexp_replace(strftime(backend_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\.$', '') || '+00' AS backend_start,
       regexp_replace(regexp_replace(strftime(xact_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\.$', '') || '+00' AS xact_start,
       regexp_replace(regexp_replace(strftime(query_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\.$', '') || '+00' AS query_start,
       regexp_replace(regexp_replace(strftime(state_change AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\.$', '') || '+00' AS state_change,
       wait_event_type, wait_event, state, backend_xid, backend_xmin, query, backend_type
FROM t
