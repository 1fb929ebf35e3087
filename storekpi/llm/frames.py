"""Shared DataFrame transformations. None of them collects an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from storekpi.llm.tasks import TextFeatureFn, map_texts
from storekpi.session import get_shuffle_partitions
from storekpi.sources.folders import materialize


class PassthroughColumns:
    """Input columns passed through an operator under temporary aliases to avoid name collisions.

    Includes the columns in `keep` (default: all), except those replaced by `output_cols`.
    """

    def __init__(
        self, df: DataFrame, keep: Sequence[str] | None, output_cols: Sequence[str]
    ):
        selected_cols = df.columns if keep is None else keep
        self._names = [
            name for name in selected_cols if name.lower() not in output_cols
        ]
        self.aliases = [f"carried_{index}" for index in range(len(self._names))]

    def hide(self) -> list[Column]:
        quoted = ["`" + name.replace("`", "``") + "`" for name in self._names]
        return [col(name).alias(alias) for name, alias in zip(quoted, self.aliases)]

    def restore(self) -> list[Column]:
        return [
            col(alias).alias(name) for name, alias in zip(self._names, self.aliases)
        ]

    def measure_texts(
        self, df: DataFrame, feature_fn: TextFeatureFn, feature_schema: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return two `map_texts` results: one materialized for statistics, one with passthroughs.

        Both are the same DataFrame unless `text` is a passthrough column. In that case the
        features are recomputed, which is cheaper than materializing a copy of the corpus.
        """
        if "text" not in self._names:
            materialized = materialize(map_texts(df, feature_fn, feature_schema))
            return materialized, materialized
        alias = self.aliases[self._names.index("text")]
        materialized = materialize(
            map_texts(df.drop(*self.aliases), feature_fn, feature_schema)
        )
        recomputed = map_texts(
            df.drop(alias), feature_fn, feature_schema, keep_text=True
        )
        return materialized, recomputed.withColumnRenamed("text", alias)


def text_or_empty(column: str | Column) -> Column:
    return coalesce(column, lit(""))


def unit_hash(column: str) -> Column:
    """Hash a column to a number in [0, 1) for deterministic sampling."""
    return shiftrightunsigned(xxhash64(column), 11) / (1 << 53)


def with_group_first(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Add `first` (the minimum `order_col`) and `copies` (the row count) per non-null `key`.

    To avoid skew, each group is salted by `order_col` into as many buckets as there are shuffle
    partitions, and only one partial aggregate per bucket is combined.
    """
    salt = pmod(xxhash64(order_col), get_shuffle_partitions(df.sparkSession))
    salted = df.withColumn("salt", salt)
    key_window = Window.partitionBy(key)
    summaries = salted.groupBy(key, "salt").agg(
        F.min(F.min(order_col)).over(key_window).alias("first"),
        F.sum(count("*")).over(key_window).alias("copies"),
    )
    return salted.join(summaries, [key, "salt"]).drop("salt")


class RowNumbering:
    """Assigns zero-based row numbers per non-null, low-cardinality key, in partition order.

    Each task numbers its own rows, sorted by `order_cols`. The rows are materialized so the
    numbers survive executor loss, and only one count per task and key is shuffled.
    """

    def __init__(self, df: DataFrame, key: str, order_cols: Sequence[str] = ()):
        self._key = key
        self._stored = materialize(
            df.sortWithinPartitions(key, *order_cols).withColumns(
                {"task": spark_partition_id(), "serial": monotonically_increasing_id()}
            )
        )

    def counts(self) -> dict:
        """Return the row count for each key."""
        return dict(self._stored.groupBy(self._key).count().collect())

    def rows(self) -> DataFrame:
        """Return the rows with `position`, their row number within the key."""
        preceding = (
            Window.partitionBy(self._key)
            .orderBy("task")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = self._stored.groupBy(self._key, "task").agg(
            (zeroifnull(F.sum(count("*")).over(preceding)) - F.min("serial")).alias(
                "shift"
            )
        )
        return (
            self._stored.join(materialize(offsets), [self._key, "task"])
            .withColumn("position", col("serial") + col("shift"))
            .drop("task", "serial", "shift")
        )
