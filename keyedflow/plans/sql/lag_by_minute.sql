-- Writes, seen, pending and lag per UTC minute of write time and write site.
WITH w AS (SELECT run_id, id, min(write_ns) AS write_ns, min(site_id) AS site_id FROM probe_writes GROUP BY run_id, id),
     f AS (SELECT run_id, id, min(seen_ns) AS first_seen_ns FROM probe_sightings GROUP BY run_id, id),
     lw AS (SELECT w.*, f.first_seen_ns, (f.first_seen_ns - w.write_ns) // 1000000 AS lag_ms FROM w LEFT JOIN f USING (run_id, id))
SELECT make_timestamp((write_ns // 60000000000) * 60000000) AS minute_start, site_id,
       count(*) AS writes, count(lag_ms) AS seen, count(*) - count(lag_ms) AS pending,
       avg(lag_ms) AS mean_lag_ms, max(lag_ms) AS max_lag_ms
FROM lw GROUP BY 1, 2
