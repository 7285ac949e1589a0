-- Writes with no sighting at all.
SELECT run_id, id, min(write_ns) AS write_ns, min(site_id) AS site_id
FROM probe_writes w
WHERE NOT EXISTS (SELECT 1 FROM probe_sightings s WHERE s.run_id = w.run_id AND s.id = w.id)
GROUP BY run_id, id
