-- Earliest sighting and distinct sighting count of every sighted key.
SELECT run_id, id, min(seen_ns) AS first_seen_ns, count(*) AS sightings
FROM (SELECT DISTINCT run_id, id, seen_ns, site_id, reader_no FROM probe_sightings)
GROUP BY run_id, id
