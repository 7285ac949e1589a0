-- Lag distribution per write site and read site of the first sighting.
WITH w AS (SELECT run_id, id, min(write_ns) AS write_ns, min(site_id) AS site_id FROM probe_writes GROUP BY run_id, id),
     f AS (SELECT run_id, id, min(seen_ns) AS first_seen_ns FROM probe_sightings GROUP BY run_id, id),
     lw AS (SELECT w.*, f.first_seen_ns, (f.first_seen_ns - w.write_ns) // 1000000 AS lag_ms FROM w LEFT JOIN f USING (run_id, id)),
     rs AS (SELECT run_id, id, min(site_id) AS r_site FROM probe_sightings s
            WHERE seen_ns = (SELECT min(seen_ns) FROM probe_sightings t WHERE t.run_id = s.run_id AND t.id = s.id)
            GROUP BY run_id, id),
     x AS (SELECT lw.site_id AS w_site, rs.r_site, lw.lag_ms FROM lw JOIN rs USING (run_id, id) WHERE lw.lag_ms IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY w_site, r_site ORDER BY lag_ms) AS rk, count(*) OVER (PARTITION BY w_site, r_site) AS n FROM x),
     g AS (SELECT w_site, r_site, count(*) AS writes, min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms, avg(lag_ms) AS mean_lag_ms,
                  max(lag_ms) FILTER (WHERE rk = ceil(0.5 * n)) AS p50_ms,
                  max(lag_ms) FILTER (WHERE rk = ceil(0.95 * n)) AS p95_ms,
                  max(lag_ms) FILTER (WHERE rk = ceil(0.99 * n)) AS p99_ms
           FROM r GROUP BY w_site, r_site)
SELECT a.site_name AS write_site, b.site_name AS read_site, writes, min_lag_ms, max_lag_ms, mean_lag_ms, p50_ms, p95_ms, p99_ms
FROM g LEFT JOIN sites a ON a.site_id = g.w_site LEFT JOIN sites b ON b.site_id = g.r_site
