WITH d AS (SELECT DISTINCT itemid, clock, ns, value FROM history),
r AS (SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY clock DESC, ns DESC, value DESC) AS rn FROM d)
SELECT a.itemid, a.clock AS lastclock, a.ns AS lastns, a.value AS lastvalue,
       b.clock AS prevclock, b.value AS prevvalue
FROM r a LEFT JOIN r b ON b.itemid = a.itemid AND b.rn = 2
WHERE a.rn = 1
