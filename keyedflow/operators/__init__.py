"""DataFrame-level operators: per-key reductions, joins of write and sighting logs, ordered
neighbours within groups, exact percentiles and graph components.  Each is built from Spark
aggregations, joins and windows so Catalyst plans it and the work spreads over the cluster."""
