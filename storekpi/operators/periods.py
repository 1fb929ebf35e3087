"""Aggregation over overlapping reporting periods, without a range join.

Periods are indexed in order of `from_date`, then `until_date`. Periods with the same start date
form a *group*, such as the month-to-date weeks of January. A day in one period of a group is in
all later ones too, so it maps to a *span* of indices, `first_period` to `last_period`. Facts get
their span through an equi-join on the day and are aggregated per span. Only the aggregates are
then exploded to one row per period.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date, timedelta
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, inline, sequence, when

from storekpi.functions.clock import local_day, on_local_days
from storekpi.operators.totals import sum_by_key
from storekpi.sources.literals import literal_column, create_literal_table

SPAN_COLUMNS = ("first_period", "last_period")

# Periods are held in memory and broadcast as one row per group and day; these limits bound both.
MAX_PERIODS = 10_000
MAX_PERIOD_DAYS = 1_000_000


class Period(NamedTuple):
    """A labelled, inclusive date range. It is empty if `from_date` is after `until_date`."""

    label: str
    from_date: date
    until_date: date


class Periods:
    """A small set of reporting periods, referenced by index in a DataFrame's `period` column."""

    def __init__(
        self, spark: SparkSession, label_column: str, periods: Iterable[Period]
    ):
        self.label_column = label_column
        self._spark = spark
        self._periods = sorted(
            periods, key=lambda period: (period.from_date, period.until_date)
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Periods:
        """Read periods from a DataFrame with a label, `from_date` and `until_date`, in that order."""
        rows = df.take(MAX_PERIODS + 1)
        if len(rows) > MAX_PERIODS:
            raise ValueError(f"A report can have at most {MAX_PERIODS} periods.")
        return cls(df.sparkSession, df.columns[0], [Period(*row) for row in rows])

    def __iter__(self) -> Iterator[Period]:
        return iter(self._periods)

    def place(
        self, facts: DataFrame, time_column: str, zone: str | None = None
    ) -> DataFrame:
        """Join each fact to its span in every matching group, dropping facts outside all periods.

        `time_column` is a timestamp interpreted in `zone`, or a date if no zone is given. The
        overall date range is also applied as a literal filter to enable predicate pushdown.
        """
        event_time = col(time_column)
        day = local_day(event_time, zone) if zone else event_time
        if self._periods:
            start = self._periods[0].from_date
            end = max(period.until_date for period in self._periods)
            in_range = (
                on_local_days(event_time, start, end, zone)
                if zone
                else event_time.between(start, end)
            )
            facts = facts.where(in_range)
        return facts.join(self._spans, day == col("_day")).drop("_day")

    def place_everywhere(self, df: DataFrame) -> DataFrame:
        """Assign undated rows the full span of every group, so they count in all periods."""
        spans = [
            dict(zip(SPAN_COLUMNS, (group[0], group[-1]))) for group in self._runs()
        ]
        span_type = "array<struct<first_period: int, last_period: int>>"
        return df.select("*", inline(literal_column(spans, span_type)))

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per `period`."""
        indices = literal_column(list(range(len(self._periods))), "array<int>")
        return df.withColumn("period", explode(indices))

    def describe(self, df: DataFrame) -> DataFrame:
        """Replace the period index with its label, `from_date` and `until_date`."""
        return df.join(self._descriptions, "period").drop("period")

    @cached_property
    def _descriptions(self) -> DataFrame:
        rows = [(index, *period) for index, period in enumerate(self._periods)]
        schema = (
            f"period int, {self.label_column} string, from_date date, until_date date"
        )
        return broadcast(create_literal_table(self._spark, rows, schema))

    @cached_property
    def _spans(self) -> DataFrame:
        rows = []
        for group in self._runs():
            day = self._periods[group[0]].from_date
            for index in group:
                while day <= self._periods[index].until_date:
                    rows.append((day, index, group[-1]))
                    day += timedelta(days=1)
            if len(rows) > MAX_PERIOD_DAYS:
                raise ValueError(
                    f"Periods can cover at most {MAX_PERIOD_DAYS} days in all."
                )
        schema = "_day date, first_period int, last_period int"
        return broadcast(create_literal_table(self._spark, rows, schema))

    def _runs(self) -> list[list[int]]:
        indices = range(len(self._periods))
        return [
            list(group)
            for _, group in groupby(indices, lambda i: self._periods[i].from_date)
        ]


def explode_periods(df: DataFrame) -> DataFrame:
    """Explode each row's span into one row per `period`."""
    return df.withColumn("period", explode(sequence(*SPAN_COLUMNS))).drop(*SPAN_COLUMNS)


def first_period_where(condition: Column) -> Column:
    """Return an aggregate for a group's first period with a row matching `condition`, or null."""
    return F.min(when(condition, col("first_period")))


def sum_by_period(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum DataFrames of key, span and measure columns into one row per key and `period`."""
    return sum_by_key(
        [*keys, "period"], explode_periods(sum_by_key([*keys, *SPAN_COLUMNS], *dfs))
    )


def marks_to_span_counts(
    items: DataFrame, keys: Sequence[str], start_columns: Sequence[str]
) -> DataFrame:
    """Convert columns holding an item's first counted period, or null, to a count of 1 for that span."""
    periods = f"array({', '.join(start_columns)})"
    start_expr = (
        f"explode(sequence(array_min({periods}), array_max({periods}))) AS first_period"
    )
    flags = [f"int({name} = first_period) AS {name}" for name in start_columns]
    return items.selectExpr(
        *keys, *start_columns, start_expr, "last_period"
    ).selectExpr(*keys, *SPAN_COLUMNS, *flags)


def count_distinct_items(
    df: DataFrame, keys: Sequence[str], item_column: str, **conditions: Column
) -> DataFrame:
    """Return rows that `sum_by_period` reduces to a distinct item count for each condition.

    An item counts from its first period in a group onwards. It is therefore shuffled once per
    group, regardless of the number of periods and conditions, and hot keys are split by item.
    """
    first_periods = [
        first_period_where(condition).alias(name)
        for name, condition in conditions.items()
    ]
    items = df.groupBy(*keys, item_column, "last_period").agg(*first_periods)
    return marks_to_span_counts(items, keys, list(conditions))
