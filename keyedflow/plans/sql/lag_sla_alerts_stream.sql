WITH w AS (SELECT run_id, id, min(write_ns) AS write_ns FROM probe_writes GROUP BY run_id, id)
SELECT run_id, id, write_ns, write_ns + 1000000000 AS deadline_ns FROM w
WHERE NOT EXISTS (SELECT 1 FROM probe_sightings s WHERE s.run_id = w.run_id AND s.id = w.id
                  AND s.seen_ns >= w.write_ns AND s.seen_ns <= w.write_ns + 1000000000)
