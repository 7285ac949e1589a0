-- Least-squares line of lag against id per run.
WITH w AS (SELECT run_id, id, min(write_ns) AS write_ns, min(site_id) AS site_id FROM probe_writes GROUP BY run_id, id),
     f AS (SELECT run_id, id, min(seen_ns) AS first_seen_ns FROM probe_sightings GROUP BY run_id, id),
     lw AS (SELECT w.*, f.first_seen_ns, (f.first_seen_ns - w.write_ns) // 1000000 AS lag_ms FROM w LEFT JOIN f USING (run_id, id))
SELECT run_id, count(*) AS n, regr_slope(lag_ms, id) AS slope, regr_intercept(lag_ms, id) AS intercept
FROM lw WHERE lag_ms IS NOT NULL GROUP BY run_id HAVING count(*) >= 2 AND var_pop(id) > 0
