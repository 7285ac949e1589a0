-- The ten slowest seen writes of each run.
WITH w AS (SELECT run_id, id, min(write_ns) AS write_ns, min(site_id) AS site_id FROM probe_writes GROUP BY run_id, id),
     f AS (SELECT run_id, id, min(seen_ns) AS first_seen_ns FROM probe_sightings GROUP BY run_id, id),
     lw AS (SELECT w.*, f.first_seen_ns, (f.first_seen_ns - w.write_ns) // 1000000 AS lag_ms FROM w LEFT JOIN f USING (run_id, id))
SELECT run_id, rank::INTEGER AS rank, id, lag_ms FROM (
  SELECT run_id, id, lag_ms, row_number() OVER (PARTITION BY run_id ORDER BY lag_ms DESC, id) AS rank FROM lw WHERE lag_ms IS NOT NULL
) WHERE rank <= 10
