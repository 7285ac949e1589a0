-- Per read site and reader: sightings, keys, orphan polls, early sightings and time span.
WITH s AS (SELECT DISTINCT run_id, id, seen_ns, site_id, reader_no FROM probe_sightings),
     w AS (SELECT run_id, id, min(write_ns) AS write_ns FROM probe_writes GROUP BY run_id, id),
     j AS (SELECT s.*, w.write_ns FROM s LEFT JOIN w USING (run_id, id))
SELECT site_id, reader_no, count(*) AS sightings, count(DISTINCT (run_id, id)) AS keys,
  count(*) FILTER (WHERE write_ns IS NULL) AS orphan_sightings,
  count(*) FILTER (WHERE seen_ns < write_ns) AS early_sightings,
  min(seen_ns) AS first_seen_ns, max(seen_ns) AS last_seen_ns
FROM j GROUP BY site_id, reader_no
