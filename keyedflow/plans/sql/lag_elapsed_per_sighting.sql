-- Elapsed milliseconds from the write to every distinct sighting of a written key.
WITH w AS (SELECT run_id, id, min(write_ns) AS write_ns FROM probe_writes GROUP BY run_id, id),
     s AS (SELECT DISTINCT run_id, id, seen_ns, site_id, reader_no FROM probe_sightings)
SELECT s.run_id, s.id, s.seen_ns, s.site_id, s.reader_no, (s.seen_ns - w.write_ns) // 1000000 AS elapsed_ms
FROM s JOIN w USING (run_id, id)
