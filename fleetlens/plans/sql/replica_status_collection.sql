SELECT DISTINCT host, clock, CAST(in_recovery AS INTEGER) AS value
FROM node_polls WHERE in_recovery IS NOT NULL
