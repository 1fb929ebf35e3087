"""Append-only log of stream events on shared storage, partitioned by day."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, lit

from storekpi.functions.clock import DAY, time_slot
from storekpi.sources.folders import find
from storekpi.sources.literals import create_literal_table


class Ledger:
    """Stores rows with their `batch_id` in `<folder>/day=<n>` partitions.

    A retried batch appends its rows again, so readers must handle duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = f"{schema}, batch_id bigint, day bigint"

    def record(self, df: DataFrame, event_time: Column, batch_id: int) -> DataFrame:
        """Append a batch, partitioned by the UTC day of `event_time`, and return related rows.

        The result contains rows from all batches in the affected and adjacent day partitions.
        `df` is scanned only once: an `Observation` collects its days during the write.
        """
        batch_id_col = lit(batch_id).cast("bigint")
        entries = df.withColumns(
            {"batch_id": batch_id_col, "day": time_slot(event_time, DAY)}
        )
        observation = Observation()
        rebalanced = entries.hint("rebalance", "day").observe(
            observation, collect_set("day").alias("days")
        )
        rebalanced.write.parquet(self._folder, "append", partitionBy="day")

        candidate_partitions = {
            f"day={day + offset}"
            for day in observation.get["days"]
            for offset in (-1, 0, 1)
        }
        partitions = sorted(
            candidate_partitions.intersection(find(self._spark, self._folder, "day=*"))
        )
        if not partitions:
            return create_literal_table(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return reader.parquet(*[f"{self._folder}/{name}" for name in partitions])
