SELECT h.name AS host, i.name AS item_name, t.itemid, t.clock, t.ns, t.value
FROM history t JOIN item_catalog i ON i.itemid = t.itemid JOIN hosts h ON h.hostid = i.hostid
WHERE EXISTS (SELECT 1 FROM item_tag g WHERE g.itemid = i.itemid AND g.tag = 'Application'
              AND g.value = 'Postgres Stat Activity')
