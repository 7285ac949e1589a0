"""Rows that a stream has delivered, filed by their own time, so that late rows can correct results.

Spark's stateful operators drop rows that come later than their watermark.  Jobs that must count every
row keep the rows in a :class:`TimeLog` instead: each micro-batch adds its rows, reads back only the
periods near them and computes the results it touched anew.  No state is held between batches, so its
size never depends on how late a row may come.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD = "_period"


@dataclass(frozen=True)
class TimeLog:
    """A Parquet folder of rows, partitioned by periods of time.

    ``seconds_at`` is a SQL expression for a row's time in whole seconds since the epoch.  A batch that
    is added again leaves copies, so readers must treat equal rows as one.
    """

    path: str
    schema: T.StructType
    seconds_at: str
    period_seconds: int = 6 * 3600
    files_per_period: int = 4

    def _period(self, shift: int = 0) -> Column:
        return F.expr(f"(({self.seconds_at}) + {shift}) div {self.period_seconds}")

    def add(self, rows: DataFrame) -> None:
        """File the rows, a busy period in several tasks."""
        part = F.pmod(F.xxhash64(*self.schema.fieldNames()), F.lit(self.files_per_period))
        filed = rows.select(*self.schema.fieldNames()).withColumn(PERIOD, self._period())
        filed.repartition(F.col(PERIOD), part).write.mode("append").partitionBy(PERIOD).parquet(self.path)

    def add_new(self, rows: DataFrame) -> None:
        """File the rows that are not there yet, each once, so that what is delivered again takes no room."""
        columns = self.schema.fieldNames()
        spark = rows.sparkSession
        self.add(spark.createDataFrame([], self.schema))  # makes the folder
        self.add(rows.select(*columns).distinct().join(self.near(spark, rows), columns, "left_anti"))

    def near(self, spark: SparkSession, rows: DataFrame, reach_seconds: int = 0, span: tuple[int, int] | None = None) -> DataFrame:
        """Filed rows of all periods within ``reach_seconds`` of any of ``rows``, and of those from the first to the
        last second of ``span``; other folders are not read."""
        around = F.sequence(self._period(-reach_seconds), self._period(reach_seconds))
        periods = [r[0] for r in rows.select(F.explode(around)).distinct().collect()]
        filed = spark.read.schema(T.StructType([*self.schema.fields, T.StructField(PERIOD, T.LongType())])).parquet(self.path)
        wanted = F.col(PERIOD).isin(periods)
        if span is not None:
            wanted |= F.col(PERIOD).between(*[second // self.period_seconds for second in span])
        return filed.where(wanted).drop(PERIOD)
