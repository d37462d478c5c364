WITH lim(key, "limit", direction) AS (VALUES
  ('pg.conn.used_pct', 90.0, 'above'), ('pg.cache.hit_pct', 80.0, 'below'),
  ('pg.replication.lag_sec', 300.0, 'above'), ('pg.xact.oldest_age_sec', 18000.0, 'above'),
  ('pg.query.longest_sec', 18000.0, 'above'), ('pg.xid.age', 18000000.0, 'above'),
  ('pg.prepared.oldest_sec', 60.0, 'above'), ('pg.archive.pending_files', 2.0, 'above'),
  ('pg.checkpoint.wal_per_hour', 12.0, 'above'), ('pg.uptime_sec', 600.0, 'below'),
  ('vfs.fs.free_pct', 10.0, 'below')),
d AS (SELECT DISTINCT itemid, clock, ns, value FROM history)
SELECT h.name AS host, i.key_ AS key, d.itemid, d.clock, d.ns, d.value,
       CAST(l."limit" AS DOUBLE) AS "limit", l.direction
FROM d JOIN item_catalog i ON i.itemid = d.itemid JOIN lim l ON l.key = i.key_
LEFT JOIN hosts h ON h.hostid = i.hostid
WHERE (l.direction = 'above' AND d.value > l."limit") OR (l.direction = 'below' AND d.value < l."limit")
