-- The keyed probe table after loading the write log.
SELECT run_id, id, min(write_ns) AS write_ns, min(site_id) AS site_id FROM probe_writes GROUP BY run_id, id
