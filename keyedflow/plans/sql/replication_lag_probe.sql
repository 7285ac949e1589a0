-- Four seeded sample ids per run and their lag.
WITH w AS (SELECT run_id, id, min(write_ns) AS write_ns, min(site_id) AS site_id FROM probe_writes GROUP BY run_id, id),
     f AS (SELECT run_id, id, min(seen_ns) AS first_seen_ns FROM probe_sightings GROUP BY run_id, id),
     lw AS (SELECT w.*, f.first_seen_ns, (f.first_seen_ns - w.write_ns) // 1000000 AS lag_ms FROM w LEFT JOIN f USING (run_id, id)),
     smp AS (SELECT run_id, id FROM (
       SELECT run_id, id, row_number() OVER (PARTITION BY run_id ORDER BY md5('42:' || run_id || ':' || id), id) AS rn FROM w) WHERE rn <= 4)
SELECT lw.run_id, lw.id, lw.write_ns, lw.lag_ms FROM lw SEMI JOIN smp USING (run_id, id)
