-- Exact nearest-rank lag percentiles per run and read site of the first sighting.
WITH w AS (SELECT run_id, id, min(write_ns) AS write_ns FROM probe_writes GROUP BY run_id, id),
     f AS (SELECT run_id, id, arg_min(site_id, (seen_ns, site_id)) AS read_site_id, min(seen_ns) AS first_seen_ns FROM probe_sightings GROUP BY run_id, id),
     x AS (SELECT w.run_id, f.read_site_id, (f.first_seen_ns - w.write_ns) // 1000000 AS lag_ms FROM w JOIN f USING (run_id, id)),
     r AS (SELECT *, row_number() OVER (PARTITION BY run_id, read_site_id ORDER BY lag_ms) AS rk, count(*) OVER (PARTITION BY run_id, read_site_id) AS n FROM x)
SELECT run_id, read_site_id, count(*) AS writes,
  max(lag_ms) FILTER (WHERE rk = ceil(0.5 * n)) AS p50_ms,
  max(lag_ms) FILTER (WHERE rk = ceil(0.95 * n)) AS p95_ms,
  max(lag_ms) FILTER (WHERE rk = ceil(0.99 * n)) AS p99_ms,
  max(lag_ms) AS max_lag_ms
FROM r GROUP BY run_id, read_site_id
