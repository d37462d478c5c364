WITH r AS (
  SELECT h.name AS host, i.name AS item_name, t.itemid, t.clock, t.ns, t.value,
         row_number() OVER (PARTITION BY h.name, i.name
                            ORDER BY t.clock DESC, t.ns DESC, t.value DESC, t.itemid) AS rn
  FROM history t JOIN item_catalog i ON i.itemid = t.itemid JOIN hosts h ON h.hostid = i.hostid)
SELECT host, item_name, itemid, clock, ns, value FROM r WHERE rn = 1
