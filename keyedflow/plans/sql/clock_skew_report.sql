-- Sightings preceding their write, per pair of write and read site.
WITH w AS (SELECT run_id, id, min(write_ns) AS write_ns, min(site_id) AS w_site FROM probe_writes GROUP BY run_id, id),
     s AS (SELECT DISTINCT run_id, id, seen_ns, site_id, reader_no FROM probe_sightings),
     j AS (SELECT w.w_site, s.site_id AS r_site, s.seen_ns - w.write_ns AS d FROM s JOIN w USING (run_id, id)),
     g AS (SELECT w_site, r_site, count(*) AS sightings, count(*) FILTER (WHERE d < 0) AS early, min(d) AS min_elapsed_ns FROM j GROUP BY w_site, r_site)
SELECT a.site_name AS write_site, b.site_name AS read_site, g.sightings, g.early, g.min_elapsed_ns
FROM g LEFT JOIN sites a ON a.site_id = g.w_site LEFT JOIN sites b ON b.site_id = g.r_site
