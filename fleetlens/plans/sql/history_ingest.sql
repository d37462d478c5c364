SELECT t.itemid, t.clock, t.value, t.ns, CAST(to_timestamp(t.clock) AS DATE) AS day
FROM history t JOIN item_catalog i ON i.itemid = t.itemid
WHERE i.value_type IN (0, 3) AND isfinite(t.value)
