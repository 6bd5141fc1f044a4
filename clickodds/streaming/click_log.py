"""Append incoming clicks to a log partitioned by date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickodds.operators.roles import filter_valid_clicks, filter_invalid_clicks
from clickodds.schema import LABELLED_LOG_SCHEMA, to_ddl
from clickodds.streaming.base import StreamJob

LOG, QUARANTINE = "log", "quarantine"


class DatedClickLog(StreamJob):
    """Writes valid clicks to ``log`` by event date, however late, and the rest to ``quarantine``.

    Spark's file sink tracks the files of each batch, which guarantees exactly-once appends.
    """

    def result(self) -> DataFrame:
        """Return the clicks from both sinks, with ``destination`` and ``click_date`` columns."""
        return self._read(LOG).unionByName(self._read(QUARANTINE))

    def _writers(self, stream):
        dated_df = stream.withColumn("click_date", F.col("click_time").cast("date"))
        writers = {
            LOG: filter_valid_clicks(dated_df).writeStream.partitionBy("click_date"),
            QUARANTINE: filter_invalid_clicks(dated_df).writeStream,
        }
        return {
            name: writer.format("parquet").option("path", f"{self.output}/{name}")
            for name, writer in writers.items()
        }

    def _read(self, destination: str) -> DataFrame:
        reader = self.spark.read.schema(
            to_ddl({**LABELLED_LOG_SCHEMA, "click_date": "date"})
        )
        stored_df = reader.parquet(f"{self.output}/{destination}")
        return stored_df.withColumn("destination", F.lit(destination))
