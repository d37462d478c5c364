WITH s AS (
  SELECT DISTINCT * FROM activity_snapshots WHERE query <> ''
    AND NOT (lower(query) LIKE 'commit%' OR lower(query) LIKE 'end%' OR lower(query) LIKE 'begin%'
             OR lower(query) LIKE 'show%' OR lower(query) LIKE 'set%')),
q AS (
  SELECT host, snapshot_ts, floor(epoch_us(snapshot_ts) / 1000000) AS clock, md5(query) AS id, query,
         count(*) AS cnt, sum(epoch_us(snapshot_ts) - epoch_us(query_start)) / 1e6 AS duration
  FROM s GROUP BY ALL),
r AS (SELECT *, max(clock) OVER (PARTITION BY host) AS now FROM q),
n AS (
  SELECT * FROM r WHERE duration IS NOT NULL AND clock > now - 600
  QUALIFY row_number() OVER (PARTITION BY host, id ORDER BY snapshot_ts DESC) = 1)
SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY duration DESC, id) AS INTEGER) AS rank,
       id, query, duration, cnt
FROM n QUALIFY rank <= 50
