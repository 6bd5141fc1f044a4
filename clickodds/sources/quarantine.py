"""Quarantine invalid rows instead of dropping them or failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickodds.sources.parquet import write_table

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def missing_items_reason(missing: Column, prefix: str = "lacks") -> Column:
    """Build a rejection reason listing the items in ``missing``, or null if the array is empty."""
    items_text = F.array_join(missing.cast("array<string>"), ", ")
    return F.when(F.size(missing) > 0, F.concat(F.lit(f"{prefix} "), items_text))


def sort_out(checked: DataFrame, path: str) -> DataFrame:
    """Write rows with a ``reason`` to ``status=quarantined`` and the rest to ``status=accepted``.

    Both partitions are written in one pass. Returns the accepted rows read back from storage.
    """
    status = F.when(F.col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED)
    stored_df = write_table(checked.withColumn("status", status), path, ("status",))
    return stored_df.filter(F.col("status") == ACCEPTED).drop("status", "reason")
