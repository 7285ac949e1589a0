-- Readers, sightings and spread of the sightings of every seen write.
WITH s AS (SELECT DISTINCT run_id, id, seen_ns, site_id, reader_no FROM probe_sightings),
     w AS (SELECT DISTINCT run_id, id FROM probe_writes)
SELECT run_id, id, count(DISTINCT (site_id, reader_no)) AS readers, count(*) AS sightings,
       (max(seen_ns) - min(seen_ns)) // 1000000 AS spread_ms
FROM s SEMI JOIN w USING (run_id, id)
GROUP BY run_id, id
