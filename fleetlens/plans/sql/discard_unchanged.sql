WITH RECURSIVE p AS (SELECT DISTINCT host, clock, patroni FROM node_polls),
s AS (SELECT host, 'scope' AS key, clock, patroni.scope AS value FROM p WHERE patroni.scope IS NOT NULL
      UNION ALL
      SELECT host, 'version' AS key, clock, patroni.version AS value FROM p WHERE patroni.version IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY host, key ORDER BY clock) AS rn FROM s),
r(host, key, rn, clock, value, kept, last_clock, last_value) AS (
  SELECT host, key, rn, clock, value, true, clock, value FROM o WHERE rn = 1
  UNION ALL
  SELECT o.host, o.key, o.rn, o.clock, o.value,
         o.value <> r.last_value OR o.clock - r.last_clock >= 300,
         CASE WHEN o.value <> r.last_value OR o.clock - r.last_clock >= 300 THEN o.clock ELSE r.last_clock END,
         CASE WHEN o.value <> r.last_value OR o.clock - r.last_clock >= 300 THEN o.value ELSE r.last_value END
  FROM r JOIN o ON o.host = r.host AND o.key = r.key AND o.rn = r.rn + 1)
SELECT host, key, clock, value FROM r WHERE kept
