SELECT h.name AS host, t.itemid, t.clock, t.ns, t.value
FROM history_text t JOIN item_catalog i ON i.itemid = t.itemid JOIN hosts h ON h.hostid = i.hostid
WHERE i.name = 'PostgreSQL: pg_stat_activity dump'
