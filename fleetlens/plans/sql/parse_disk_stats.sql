WITH d AS (SELECT DISTINCT host, device, clock, line FROM disk_raw),
s AS (SELECT host, device, clock,
             string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS p FROM d)
SELECT host, device, clock,
  CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS read_ops,
  CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS read_merged,
  CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS BIGINT) END AS read_sectors,
  CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS read_ms,
  CASE WHEN regexp_full_match(p[5], '[+-]?[0-9]+') THEN TRY_CAST(p[5] AS BIGINT) END AS write_ops,
  CASE WHEN regexp_full_match(p[6], '[+-]?[0-9]+') THEN TRY_CAST(p[6] AS BIGINT) END AS write_merged,
  CASE WHEN regexp_full_match(p[7], '[+-]?[0-9]+') THEN TRY_CAST(p[7] AS BIGINT) END AS write_sectors,
  CASE WHEN regexp_full_match(p[8], '[+-]?[0-9]+') THEN TRY_CAST(p[8] AS BIGINT) END AS write_ms,
  CASE WHEN regexp_full_match(p[9], '[+-]?[0-9]+') THEN TRY_CAST(p[9] AS BIGINT) END AS in_flight,
  CASE WHEN regexp_full_match(p[10], '[+-]?[0-9]+') THEN TRY_CAST(p[10] AS BIGINT) END AS io_ms,
  CASE WHEN regexp_full_match(p[11], '[+-]?[0-9]+') THEN TRY_CAST(p[11] AS BIGINT) END AS weighted_io_ms
FROM s
