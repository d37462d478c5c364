WITH s AS (SELECT DISTINCT * FROM activity_snapshots),
q AS (
  SELECT host, snapshot_ts, md5(query) AS id, count(*) AS n,
         sum(epoch_us(snapshot_ts) - epoch_us(query_start)) / 1e6 AS d
  FROM s
  WHERE query IS NOT NULL AND query <> ''
    AND NOT (lower(query) LIKE 'commit%' OR lower(query) LIKE 'end%' OR lower(query) LIKE 'begin%'
             OR lower(query) LIKE 'show%' OR lower(query) LIKE 'set%')
  GROUP BY host, snapshot_ts, md5(query))
SELECT host, snapshot_ts, CAST(floor(epoch_us(snapshot_ts) / 1000000) AS BIGINT) AS clock, id,
       'count' AS metric, CAST(n AS DOUBLE) AS value FROM q
UNION ALL
SELECT host, snapshot_ts, CAST(floor(epoch_us(snapshot_ts) / 1000000) AS BIGINT), id, 'duration', d FROM q
