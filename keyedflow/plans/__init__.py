"""Jobs: each function takes a session and a data folder, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns its result as a DataFrame.  Jobs that maintain
tables or streams write them under the session's ``spark.checkpoint.dir``."""
