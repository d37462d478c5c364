WITH d AS (
  SELECT DISTINCT t.itemid, t.clock, t.ns, t.value FROM history t
  JOIN item_catalog i ON i.itemid = t.itemid WHERE i.value_type = 3),
l AS (SELECT *, lag(clock) OVER w AS pc, lag(ns) OVER w AS pn, lag(value) OVER w AS pv
      FROM d WINDOW w AS (PARTITION BY itemid ORDER BY clock, ns, value)),
r AS (SELECT itemid, clock, ns, value - pv AS dv,
             CAST(clock - pc AS DOUBLE) + (ns - pn) / 1e9 AS dt FROM l WHERE pc IS NOT NULL)
SELECT itemid, clock, ns, 1.0 * dv / dt AS rate FROM r WHERE dv >= 0 AND dt > 0
