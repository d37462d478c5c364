WITH d AS (SELECT DISTINCT host, device, clock, line FROM disk_raw),
s AS (SELECT host, device, clock,
             string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS p FROM d),
ps AS (SELECT host, device, clock,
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
FROM s),
dev AS (SELECT DISTINCT host, device FROM disk_raw
        WHERE NOT contains(device, 'sr') AND NOT contains(device, 'loop') AND NOT contains(device, 'ram')),
r AS (SELECT ps.* FROM ps JOIN dev USING (host, device)
      WHERE read_ops IS NOT NULL OR read_merged IS NOT NULL OR read_sectors IS NOT NULL OR read_ms IS NOT NULL OR write_ops IS NOT NULL OR write_merged IS NOT NULL OR write_sectors IS NOT NULL OR write_ms IS NOT NULL OR io_ms IS NOT NULL OR weighted_io_ms IS NOT NULL OR in_flight IS NOT NULL),
w AS (SELECT r.*,
  last(CASE WHEN read_ops IS NOT NULL THEN {'v': read_ops, 't': clock} END IGNORE NULLS) OVER (PARTITION BY host, device ORDER BY clock ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_read_ops,
  last(CASE WHEN read_merged IS NOT NULL THEN {'v': read_merged, 't': clock} END IGNORE NULLS) OVER (PARTITION BY host, device ORDER BY clock ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_read_merged,
  last(CASE WHEN read_sectors IS NOT NULL THEN {'v': read_sectors, 't': clock} END IGNORE NULLS) OVER (PARTITION BY host, device ORDER BY clock ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_read_sectors,
  last(CASE WHEN read_ms IS NOT NULL THEN {'v': read_ms, 't': clock} END IGNORE NULLS) OVER (PARTITION BY host, device ORDER BY clock ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_read_ms,
  last(CASE WHEN write_ops IS NOT NULL THEN {'v': write_ops, 't': clock} END IGNORE NULLS) OVER (PARTITION BY host, device ORDER BY clock ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_write_ops,
  last(CASE WHEN write_merged IS NOT NULL THEN {'v': write_merged, 't': clock} END IGNORE NULLS) OVER (PARTITION BY host, device ORDER BY clock ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_write_merged,
  last(CASE WHEN write_sectors IS NOT NULL THEN {'v': write_sectors, 't': clock} END IGNORE NULLS) OVER (PARTITION BY host, device ORDER BY clock ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_write_sectors,
  last(CASE WHEN write_ms IS NOT NULL THEN {'v': write_ms, 't': clock} END IGNORE NULLS) OVER (PARTITION BY host, device ORDER BY clock ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_write_ms,
  last(CASE WHEN io_ms IS NOT NULL THEN {'v': io_ms, 't': clock} END IGNORE NULLS) OVER (PARTITION BY host, device ORDER BY clock ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_io_ms,
  last(CASE WHEN weighted_io_ms IS NOT NULL THEN {'v': weighted_io_ms, 't': clock} END IGNORE NULLS) OVER (PARTITION BY host, device ORDER BY clock ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_weighted_io_ms
  FROM r)
SELECT host, device, clock,
  CASE WHEN read_ops IS NOT NULL AND p_read_ops IS NOT NULL AND read_ops - p_read_ops.v >= 0 AND clock - p_read_ops.t > 0 THEN CAST(read_ops - p_read_ops.v AS DOUBLE) * 1 / (clock - p_read_ops.t) END AS read_ops_s,
  CASE WHEN read_merged IS NOT NULL AND p_read_merged IS NOT NULL AND read_merged - p_read_merged.v >= 0 AND clock - p_read_merged.t > 0 THEN CAST(read_merged - p_read_merged.v AS DOUBLE) * 1 / (clock - p_read_merged.t) END AS read_merged_s,
  CASE WHEN read_sectors IS NOT NULL AND p_read_sectors IS NOT NULL AND read_sectors - p_read_sectors.v >= 0 AND clock - p_read_sectors.t > 0 THEN CAST(read_sectors - p_read_sectors.v AS DOUBLE) * 512 / (clock - p_read_sectors.t) END AS read_bytes_s,
  CASE WHEN read_ms IS NOT NULL AND p_read_ms IS NOT NULL AND read_ms - p_read_ms.v >= 0 AND clock - p_read_ms.t > 0 THEN CAST(read_ms - p_read_ms.v AS DOUBLE) * 1 / (clock - p_read_ms.t) END AS read_ms_s,
  CASE WHEN write_ops IS NOT NULL AND p_write_ops IS NOT NULL AND write_ops - p_write_ops.v >= 0 AND clock - p_write_ops.t > 0 THEN CAST(write_ops - p_write_ops.v AS DOUBLE) * 1 / (clock - p_write_ops.t) END AS write_ops_s,
  CASE WHEN write_merged IS NOT NULL AND p_write_merged IS NOT NULL AND write_merged - p_write_merged.v >= 0 AND clock - p_write_merged.t > 0 THEN CAST(write_merged - p_write_merged.v AS DOUBLE) * 1 / (clock - p_write_merged.t) END AS write_merged_s,
  CASE WHEN write_sectors IS NOT NULL AND p_write_sectors IS NOT NULL AND write_sectors - p_write_sectors.v >= 0 AND clock - p_write_sectors.t > 0 THEN CAST(write_sectors - p_write_sectors.v AS DOUBLE) * 512 / (clock - p_write_sectors.t) END AS write_bytes_s,
  CASE WHEN write_ms IS NOT NULL AND p_write_ms IS NOT NULL AND write_ms - p_write_ms.v >= 0 AND clock - p_write_ms.t > 0 THEN CAST(write_ms - p_write_ms.v AS DOUBLE) * 1 / (clock - p_write_ms.t) END AS write_ms_s,
  in_flight,
  CASE WHEN io_ms IS NOT NULL AND p_io_ms IS NOT NULL AND io_ms - p_io_ms.v >= 0 AND clock - p_io_ms.t > 0 THEN CAST(io_ms - p_io_ms.v AS DOUBLE) * 1 / (clock - p_io_ms.t) END AS io_ms_s,
  CASE WHEN weighted_io_ms IS NOT NULL AND p_weighted_io_ms IS NOT NULL AND weighted_io_ms - p_weighted_io_ms.v >= 0 AND clock - p_weighted_io_ms.t > 0 THEN CAST(weighted_io_ms - p_weighted_io_ms.v AS DOUBLE) * 1 / (clock - p_weighted_io_ms.t) END AS weighted_io_ms_s
FROM w
