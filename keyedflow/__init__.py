"""keyedflow: keyed ingest, contact search fields and replication-lag analytics on Spark.

The library is a set of ``DataFrame -> DataFrame`` and ``Column -> Column`` building blocks
built from Spark's own expressions, plus job functions (``keyedflow.plans``) that read a data
folder and return the result of one report or ingest run.

Families:

* ingest   - message topics and landed CSV files streamed into last-write-wins keyed tables;
* fields   - packed contact histories turned into multi-valued search fields and lookups;
* lag      - replication lag from a write log joined with a log of sightings, batch or stream.
"""

__version__ = "0.1.0"
