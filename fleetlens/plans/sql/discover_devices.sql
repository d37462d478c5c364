SELECT host, device, min(clock) AS first_seen, max(clock) AS last_seen
FROM disk_raw
WHERE NOT contains(device, 'sr') AND NOT contains(device, 'loop') AND NOT contains(device, 'ram')
GROUP BY host, device
