SELECT h.name AS host, i.name AS item_name, t.itemid, t.clock, t.ns, t.value
FROM history t JOIN item_catalog i ON i.itemid = t.itemid JOIN hosts h ON h.hostid = i.hostid
WHERE EXISTS (SELECT 1 FROM items_applications ia JOIN applications a ON a.applicationid = ia.applicationid
              WHERE ia.itemid = i.itemid AND a.name = 'Postgres Stat Activity')
