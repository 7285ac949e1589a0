-- Milliseconds from each seen write to its first sighting.
WITH w AS (SELECT run_id, id, min(write_ns) AS write_ns FROM probe_writes GROUP BY run_id, id),
     s AS (SELECT run_id, id, min(seen_ns) AS first_seen_ns FROM probe_sightings GROUP BY run_id, id)
SELECT w.run_id, w.id, w.write_ns, s.first_seen_ns, (s.first_seen_ns - w.write_ns) // 1000000 AS lag_ms
FROM w JOIN s USING (run_id, id)
