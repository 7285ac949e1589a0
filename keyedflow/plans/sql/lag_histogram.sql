-- Seen writes per power-of-two millisecond lag bucket.
WITH w AS (SELECT run_id, id, min(write_ns) AS write_ns, min(site_id) AS site_id FROM probe_writes GROUP BY run_id, id),
     f AS (SELECT run_id, id, min(seen_ns) AS first_seen_ns FROM probe_sightings GROUP BY run_id, id),
     lw AS (SELECT w.*, f.first_seen_ns, (f.first_seen_ns - w.write_ns) // 1000000 AS lag_ms FROM w LEFT JOIN f USING (run_id, id))
SELECT CASE WHEN lag_ms < 0 THEN -1 WHEN lag_ms = 0 THEN 0 ELSE (1::BIGINT << (length(bin(lag_ms)) - 1)) END::BIGINT AS bucket_lo_ms,
       count(*) AS writes
FROM lw WHERE lag_ms IS NOT NULL GROUP BY 1
