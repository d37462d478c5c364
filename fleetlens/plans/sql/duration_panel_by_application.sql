WITH it AS (
  SELECT c.itemid, CAST(c.itemid AS VARCHAR) AS grp, h.name AS host
  FROM item_catalog c JOIN hosts h ON h.hostid = c.hostid
  WHERE EXISTS (SELECT 1 FROM items_applications ia JOIN applications a ON a.applicationid = ia.applicationid
                WHERE ia.itemid = c.itemid AND a.name = 'Postgres Stat Activity' AND a.hostid = c.hostid)),
tx AS (SELECT it.host, it.grp, t.clock, t.ns, t.value FROM history_text t JOIN it ON it.itemid = t.itemid),
nm AS (SELECT it.host, it.grp, t.clock, t.ns, t.value FROM history t JOIN it ON it.itemid = t.itemid),
nw AS (SELECT host, max(clock) AS now FROM (SELECT host, clock FROM tx UNION ALL SELECT host, clock FROM nm) GROUP BY host),
lt AS (SELECT tx.host, tx.grp, tx.value FROM tx JOIN nw ON nw.host = tx.host
       WHERE tx.clock > nw.now - 600 AND tx.clock <= nw.now
       QUALIFY row_number() OVER (PARTITION BY tx.host, tx.grp ORDER BY tx.clock DESC, tx.ns DESC, tx.value DESC) = 1),
ld AS (SELECT nm.host, nm.grp, nm.value FROM nm JOIN nw ON nw.host = nm.host
       WHERE nm.clock > nw.now - 600 AND nm.clock <= nw.now
       QUALIFY row_number() OVER (PARTITION BY nm.host, nm.grp ORDER BY nm.clock DESC, nm.ns DESC, nm.value DESC) = 1),
p AS (SELECT lt.host, lt.value AS query, ld.value AS duration, count(*) AS cnt
      FROM lt JOIN ld ON ld.host = lt.host GROUP BY ALL)
SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY duration DESC, query) AS INTEGER) AS rank,
       query, duration, cnt
FROM p QUALIFY rank <= 50
