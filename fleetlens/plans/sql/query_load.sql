WITH s AS (SELECT DISTINCT * FROM activity_snapshots)
SELECT host, snapshot_ts, md5(query) AS id, query, datname, application_name, state,
       sum(epoch_us(snapshot_ts) - epoch_us(query_start)) / 1e6 AS duration_s,
       count(*) AS count
FROM s
WHERE query IS NOT NULL AND query <> ''
  AND NOT (lower(query) LIKE 'commit%' OR lower(query) LIKE 'end%' OR lower(query) LIKE 'begin%'
           OR lower(query) LIKE 'show%' OR lower(query) LIKE 'set%')
GROUP BY host, snapshot_ts, query, datname, application_name, state
