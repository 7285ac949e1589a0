-- One line per probe run.
WITH w AS (SELECT run_id, id, min(write_ns) AS write_ns, min(site_id) AS site_id FROM probe_writes GROUP BY run_id, id),
     f AS (SELECT run_id, id, min(seen_ns) AS first_seen_ns FROM probe_sightings GROUP BY run_id, id),
     lw AS (SELECT w.*, f.first_seen_ns, (f.first_seen_ns - w.write_ns) // 1000000 AS lag_ms FROM w LEFT JOIN f USING (run_id, id)),
     o AS (SELECT run_id, count(*) AS orphans FROM (SELECT DISTINCT run_id, id FROM probe_sightings) s
           WHERE NOT EXISTS (SELECT 1 FROM probe_writes p WHERE p.run_id = s.run_id AND p.id = s.id) GROUP BY run_id)
SELECT lw.run_id, min(site_id) AS site_id, count(*) AS writes, count(lag_ms) AS seen, count(*) - count(lag_ms) AS pending,
       coalesce(any_value(o.orphans), 0) AS orphans, min(lag_ms) AS min_lag_ms, avg(lag_ms) AS mean_lag_ms, max(lag_ms) AS max_lag_ms
FROM lw LEFT JOIN o USING (run_id) GROUP BY lw.run_id
