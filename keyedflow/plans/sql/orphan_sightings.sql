-- Keys sighted or polled for that no write produced.
SELECT run_id, id, count(*) AS sightings, min(seen_ns) AS first_seen_ns
FROM (SELECT DISTINCT run_id, id, seen_ns, site_id, reader_no FROM probe_sightings) s
WHERE NOT EXISTS (SELECT 1 FROM probe_writes w WHERE w.run_id = s.run_id AND w.id = s.id)
GROUP BY run_id, id
