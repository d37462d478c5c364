WITH lim(key, "limit", direction) AS (VALUES
  ('pg.conn.used_pct', 90.0, 'above'), ('pg.cache.hit_pct', 80.0, 'below'),
  ('pg.replication.lag_sec', 300.0, 'above'), ('pg.xact.oldest_age_sec', 18000.0, 'above'),
  ('pg.query.longest_sec', 18000.0, 'above'), ('pg.xid.age', 18000000.0, 'above'),
  ('pg.prepared.oldest_sec', 60.0, 'above'), ('pg.archive.pending_files', 2.0, 'above'),
  ('pg.checkpoint.wal_per_hour', 12.0, 'above'), ('pg.uptime_sec', 600.0, 'below'),
  ('vfs.fs.free_pct', 10.0, 'below')),
s AS (
  SELECT *, row_number() OVER (PARTITION BY itemid, clock ORDER BY ns DESC, value DESC) AS nth FROM history),
f AS (
  SELECT h.name AS host, i.key_ AS key, s.itemid, s.clock, s.value, l.direction, CAST(l."limit" AS DOUBLE) AS "limit",
         CASE l.direction WHEN 'above' THEN s.value > l."limit" ELSE s.value < l."limit" END AS past
  FROM s JOIN item_catalog i ON i.itemid = s.itemid JOIN lim l ON l.key = i.key_
  LEFT JOIN hosts h ON h.hostid = i.hostid WHERE s.nth = 1),
g AS (
  SELECT *, count(*) FILTER (NOT past) OVER (PARTITION BY itemid ORDER BY clock) AS sound_before FROM f)
SELECT p.host, p.key, p.itemid, min(p.clock) AS start, any_value(o.clock) AS "end", p.direction, p."limit",
       CASE p.direction WHEN 'above' THEN max(p.value) ELSE min(p.value) END AS worst, count(*) AS samples
FROM g p LEFT JOIN g o ON o.itemid = p.itemid AND NOT o.past AND o.sound_before = p.sound_before + 1
WHERE p.past GROUP BY p.host, p.key, p.itemid, p.direction, p."limit", p.sound_before
