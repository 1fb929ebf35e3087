"""Test the reusable operators against brute-force results and for partition skew on hot keys."""

import statistics
from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, timestamp_seconds

from storekpi.operators.components import connected_components
from storekpi.operators.frequent import frequent_values
from storekpi.operators.joins import join_facts, join_dimension
from storekpi.operators.periods import (
    MAX_PERIODS,
    SPAN_COLUMNS,
    Period,
    Periods,
    count_distinct_items,
    sum_by_period,
)
from storekpi.operators.quantiles import with_cumulative_weights, median, percentile
from storekpi.operators.running import (
    with_running_totals,
    with_running_totals_by_time,
    intervals_to_events,
    with_rank,
)
from storekpi.operators.totals import sum_by_key, with_group_aggregate
from storekpi.sources.literals import create_literal_table
from tests.support.comparison import assert_same_rows, rows_of

FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def day(offset: int) -> date:
    return date(2025, 1, 1) + timedelta(days=offset)


def largest_partition_share(df) -> float:
    sizes = Counter(row[0] for row in rows_of(df.select(spark_partition_id(), "*")))
    return max(sizes.values()) / sizes.total()


@FAST_HYPOTHESIS_SETTINGS
@given(
    ranges=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), max_size=8),
    facts=st.lists(
        st.tuples(st.integers(-1, 10), st.integers(0, 4), st.booleans()), min_size=10
    ),
)
@example(
    ranges=[(0, 2), (0, 5), (0, 5), (4, 7), (4, 1)], facts=[(1, 1, False), (5, 1, True)]
)
def test_period_totals_match_range_join(spark, ranges, facts):
    labelled_periods = [
        Period(str(n), day(start), day(end)) for n, (start, end) in enumerate(ranges)
    ]
    periods = Periods(spark, "label", labelled_periods)
    rows = [(day(offset), code, flag) for offset, code, flag in facts]
    assigned_df = periods.place(
        create_literal_table(spark, rows, "day date, code int, flag boolean"), "day"
    )
    totals_df = sum_by_period(
        [],
        assigned_df.selectExpr(*SPAN_COLUMNS, "1 AS facts"),
        count_distinct_items(
            assigned_df, [], "code", codes=lit(True), flagged=col("flag")
        ),
    )
    expected = []
    for label, start, end in labelled_periods:
        period_rows = [row for row in rows if start <= row[0] <= end]
        codes = {row[1] for row in period_rows}
        flagged = {row[1] for row in period_rows if row[2]}
        expected += (
            [(label, len(period_rows), len(codes), len(flagged))] if period_rows else []
        )
    actual_df = periods.describe(totals_df).select("label", "facts", "codes", "flagged")
    assert_same_rows(rows_of(actual_df), expected)


def test_rejects_too_many_periods(spark):
    df = spark.range(MAX_PERIODS + 1).selectExpr(
        "string(id)", "current_date", "current_date"
    )
    with pytest.raises(ValueError, match="at most"):
        Periods.from_frame(df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_dimension_avoids_skew_from_duplicates_and_null_keys(
    spark_without_broadcast, how
):
    spark = spark_without_broadcast
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    facts_df = spark.range(0, 30_000, numPartitions=64).selectExpr(key_expr)
    dimension_df = spark.range(900).selectExpr("id AS key", "-id AS label")
    joined_df = join_dimension(facts_df, dimension_df, "key", how)
    assert Counter(rows_of(joined_df)) == Counter(
        rows_of(facts_df.join(dimension_df, "key", how))
    )
    assert largest_partition_share(joined_df) < 0.3


def test_join_facts_avoids_skew_from_hot_key_on_any_side(spark_without_broadcast):
    def make_skewed_df(name: str, hot_key: int):
        key_expr = f"if(id % 3 = 0, {hot_key}, id) AS key"
        return spark_without_broadcast.range(6000).selectExpr(key_expr, f"id AS {name}")

    a = make_skewed_df("a", 1)
    b = make_skewed_df("b", 2)
    c = make_skewed_df("c", 4)
    joined_df = join_facts([a, b, c], "key")
    assert Counter(rows_of(joined_df)) == Counter(
        rows_of(a.join(b, "key").join(c, "key"))
    )
    assert largest_partition_share(joined_df) < 0.2


def test_join_facts_emits_each_pair_once_when_key_is_hot_on_both_sides(spark):
    left_df, right_df = [
        spark.range(40).selectExpr("'hot' AS key", f"id AS {name}") for name in "ab"
    ]
    expected = [("hot", a, b) for a in range(40) for b in range(40)]
    assert_same_rows(rows_of(join_facts([left_df, right_df], "key")), expected)


def test_frequent_values_in_high_cardinality_column(spark):
    value_expr = """
        CASE WHEN id % 100 = 0 THEN 'just enough' WHEN id % 100 < 21 THEN 'common'
             WHEN id % 400 = 21 THEN 'too rare' WHEN id % 100 = 22 THEN NULL ELSE string(id) END
    """
    df = spark.range(0, 400_000, numPartitions=20).select(
        expr(value_expr).alias("name")
    )
    actual = {
        name: counts for name, *counts in rows_of(frequent_values(df, "name", 0.01))
    }
    assert actual == {
        "just enough": [pytest.approx(4_000, abs=990), 396_000],
        "common": [pytest.approx(80_000, abs=990), 396_000],
    }


def test_sum_by_key_groups_null_keys_and_zero_fills_missing_measures(spark):
    first_df = create_literal_table(
        spark, [("a", 1), (None, 2), (None, 3)], "key string, x int"
    )
    second_df = create_literal_table(
        spark, [("b", 0.5), ("a", None)], "key string, y double"
    )
    expected = [("a", 1, 0.0), ("b", 0, 0.5), (None, 5, 0.0)]
    assert_same_rows(rows_of(sum_by_key(["key"], first_df, second_df)), expected)


def test_group_aggregate_does_not_shuffle_group_into_one_partition(
    spark_without_broadcast,
):
    df = spark_without_broadcast.range(5, 5000).selectExpr("'one' AS key", "id")
    actual_df = with_group_aggregate(df, ["key"], F.min, "id", "least", ["id"])
    assert sorted(rows_of(actual_df)) == [("one", n, 5) for n in range(5, 5000)]
    assert largest_partition_share(actual_df) < 0.2


def test_running_totals_carry_across_buckets(spark_without_broadcast):
    rng = Random(3)
    rows = [
        (rng.choice("aaab"), rng.randrange(400), rng.choice([None, -2, 5]))
        for _ in range(600)
    ]
    df = create_literal_table(
        spark_without_broadcast, rows, "key string, at int, x int"
    )
    totals_df = with_running_totals(
        df.withColumn("y", expr("x * at")),
        ["key"],
        "at",
        expr("at DIV 5"),
        ["x"],
        ["y"],
    )
    expected = []
    for key, at, _ in rows:
        window_rows = [
            (x, x * t) for k, t, x in rows if k == key and t <= at and x is not None
        ]
        running_max = max((y for _, y in window_rows), default=None)
        expected.append((key, at, sum(x for x, _ in window_rows), running_max))
    assert_same_rows(rows_of(totals_df.drop("x", "y")), expected)
    assert largest_partition_share(totals_df) < 0.3


def test_interval_events_count_each_distinct_active_interval_once(
    spark_without_broadcast,
):
    rng = Random(4)
    starts = [
        (rng.choice("aaab"), rng.choice(["x", None]), rng.randrange(400))
        for _ in range(600)
    ]
    rows = [(key, code, n, n + rng.choice([1, 1, 3, 90])) for key, code, n in starts]
    rows += rows[:50] + rows[:1] * 300
    df = create_literal_table(
        spark_without_broadcast, rows, "key string, code string, a int, b int"
    )
    intervals_df = df.withColumns(
        {bound: timestamp_seconds(col(bound) * 86_400) for bound in "ab"}
    )
    events_df = intervals_to_events(intervals_df, ["key"], "a", "b")
    totals_df = with_running_totals_by_time(
        events_df, ["key"], "at", ["opened"], bucket="bucket"
    )
    distinct_rows = set(rows)
    expected = [
        (key, code, at, sum(k == key and a <= at < b for k, _, a, b in distinct_rows))
        for key, code, *bounds in distinct_rows
        for at in bounds
    ]
    actual_df = totals_df.selectExpr(
        "key", "code", "unix_seconds(at) DIV 86400", "opened_so_far"
    )
    assert_same_rows(rows_of(actual_df), expected)
    assert largest_partition_share(totals_df) < 0.3


def test_interval_events_pre_aggregate_duplicates_only_when_skewed(spark, capsys):
    def get_plan(start_expr: str) -> str:
        bound_exprs = [
            f"timestamp_seconds({start_expr}) AS a",
            f"timestamp_seconds({start_expr} + 9) AS b",
        ]
        intervals_to_events(
            spark.range(3000).selectExpr("1 AS key", *bound_exprs), ["key"], "a", "b"
        ).explain()
        return capsys.readouterr().out

    assert "HashAggregate" in get_plan("if(id % 3 = 0, 0, id)")
    assert "HashAggregate" not in get_plan("id")


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.floats(-1e9, 1e9) | st.sampled_from([0.0, 0.1, 1e-9]), min_size=10))
@example([0.0, -0.0, 1.0, 1.0000001, 1.0, -3.5])
def test_ranks_match_brute_force(spark, values):
    df = create_literal_table(
        spark, [(1, value) for value in values], "key int, value double"
    )
    expected = []
    for value in values:
        rank = 1 + sum(other < value for other in values)
        expected.append((rank, rank + (values.count(value) - 1) / 2))
    ranked_df = with_rank(df, ["key"], "value").select("rank", "mean_rank")
    assert_same_rows(rows_of(ranked_df), expected)


def test_quantiles_from_histograms(spark):
    rng = Random(5)
    groups = {
        size: sorted(rng.randrange(-5, 20) for _ in range(size))
        for size in range(1, 120)
    }
    counts = [
        (key, *pair)
        for key, values in groups.items()
        for pair in Counter(values).items()
    ]
    histogram_df = create_literal_table(
        spark, counts, "key int, value bigint, weight bigint"
    )
    actual_df = (
        with_cumulative_weights(histogram_df, ["key"], "value")
        .groupBy("key")
        .agg(percentile("value", 90), median("value"))
    )
    expected = [
        (size, values[-(-size * 90 // 100) - 1], statistics.median(values))
        for size, values in groups.items()
    ]
    assert_same_rows(rows_of(actual_df), expected)


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_connected_components_of_chain_star_and_cycle(request, session):
    chain = list(range(100, 220))
    Random(7).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *[(50, leaf) for leaf in range(10, 50)],
        *[(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)],
    ]
    edges_df = create_literal_table(
        request.getfixturevalue(session), edges, "a bigint, b bigint"
    )
    expected = [(2, 1), (3, 1)]
    expected += [(node, 10) for node in range(11, 51)] + [
        (node, 100) for node in range(101, 220)
    ]
    assert sorted(rows_of(connected_components(edges_df))) == expected
