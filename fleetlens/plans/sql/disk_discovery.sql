WITH d AS (
  SELECT host, device, min(clock) AS first_seen, max(clock) AS last_seen
  FROM disk_raw
  WHERE NOT contains(device, 'sr') AND NOT contains(device, 'loop') AND NOT contains(device, 'ram')
  GROUP BY host, device),
l AS (SELECT host, max(last_seen) AS latest FROM d GROUP BY host),
s AS (SELECT d.*, CASE WHEN last_seen >= latest - 3600 THEN 'present'
                       WHEN last_seen > latest - 1209600 THEN 'lost' ELSE 'expired' END AS status
      FROM d JOIN l USING (host))
SELECT host, device, first_seen, last_seen, status,
       CASE WHEN status <> 'present' THEN last_seen END AS lost_since
FROM s
