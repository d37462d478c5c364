WITH s AS (SELECT DISTINCT * FROM activity_snapshots)
SELECT * FROM s WHERE state IS NOT NULL AND state <> 'idle'
