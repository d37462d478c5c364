WITH p AS (
  SELECT itemid,
         CASE WHEN regexp_full_match(history, '[0-9]+[smhdw]?')
              THEN CAST(regexp_extract(history, '^([0-9]+)', 1) AS BIGINT) *
                   CASE regexp_extract(history, '([smhdw])$', 1)
                        WHEN 'm' THEN 60 WHEN 'h' THEN 3600 WHEN 'd' THEN 86400
                        WHEN 'w' THEN 604800 ELSE 1 END END AS period
  FROM item_catalog)
SELECT t.itemid, t.clock, t.value, t.ns FROM history t JOIN p ON p.itemid = t.itemid
WHERE p.period IS NOT NULL AND t.clock >= (SELECT max(clock) FROM history) - p.period
