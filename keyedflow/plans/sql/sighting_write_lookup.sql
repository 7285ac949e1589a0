-- Stored write time of every key readers asked about, null when never written.
WITH k AS (SELECT DISTINCT run_id, id FROM probe_sightings),
     w AS (SELECT run_id, id, min(write_ns) AS write_ns FROM probe_writes GROUP BY run_id, id)
SELECT k.run_id, k.id, w.write_ns FROM k LEFT JOIN w USING (run_id, id)
