"""Test the physical plan properties that determine whether queries scale to large data."""

import re

import pytest
from pyspark.sql.functions import lit

from storekpi import Warehouse
from storekpi.catalog import QUERIES
from storekpi.jobs.current_orders import CurrentOrders
from storekpi.operators import joins
from storekpi.plans.calendar import build_report_months, build_report_weeks
from storekpi.plans.reports import build_monthly_report_rows, build_weekly_report_rows
from storekpi.plans.weekly import avg_prep_time
from storekpi.rules import DEFAULT_AS_OF, DEFAULT_YEAR
from storekpi.sources.folders import materialize
from storekpi.sources.keyed_table import KeyedTable
from storekpi.sources.schemas import SCHEMAS
from storekpi.streaming.menu_status import LiveMenuStatus
from storekpi.streaming.slow_serving import LiveSlowServing
from tests.support.tables import make_item

SLOW_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|SinglePartition"
)


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def build_report(spark, folder: str, kind: str):
    warehouse = Warehouse.from_folder(spark, folder)
    if kind == "weekly":
        return build_weekly_report_rows(
            warehouse, build_report_weeks(warehouse, DEFAULT_YEAR, DEFAULT_AS_OF)
        )
    return build_monthly_report_rows(
        warehouse, build_report_months(warehouse, DEFAULT_YEAR, DEFAULT_AS_OF)
    )


def find_table_scans(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet]" in node]


@pytest.mark.parametrize("kind", ["weekly", "monthly"])
def test_reports_use_only_equi_joins_and_generated_code(spark, supplied, plan_of, kind):
    assert not SLOW_OPERATORS.search(plan_of(build_report(spark, supplied, kind)))


def test_monthly_report_scans_each_fact_table_once(spark, supplied, plan_of):
    plan = plan_of(build_report(spark, supplied, "monthly"))
    for table in ("mar_items", "platform_orders", "salesorder_brands", "reviews"):
        assert len(find_table_scans(plan, table)) == 1
    assert "review_text" not in plan


def test_period_and_status_filters_are_pushed_down(spark, supplied, plan_of):
    [scan] = find_table_scans(
        plan_of(avg_prep_time(spark, supplied)), "platform_orders"
    )
    for pushed_filter in (
        "EqualTo(status,",
        "GreaterThanOrEqual(ordered_at,",
        "LessThan(ordered_at,",
    ):
        assert pushed_filter in scan
    assert "cancel_reason" not in scan and "external_id" not in scan


def test_only_bounded_tables_are_broadcast_above_threshold(
    spark_without_broadcast, supplied, plan_of
):
    plan = plan_of(build_report(spark_without_broadcast, supplied, "weekly"))
    join_keys = re.findall(
        r"BroadcastHashJoin\nLeft keys.*\nRight keys \[\d+\]: \[(\w+)#", plan
    )
    assert set(join_keys) == {
        "_day",
        "period",
        "brand_id",
        "channel_id",
        "mar_reason_id",
    }


@pytest.mark.parametrize(
    "name",
    [
        "serving_time_detail",
        "rolling_complaint_rate",
        "kitchen_load_at_accept",
        "complaint_service_context",
        "cancellation_bursts",
        "daily_order_anomalies",
        "prep_time_change_points",
        "item_outage_spells",
    ],
)
def test_range_queries_avoid_range_joins(spark, supplied, plan_of, name):
    assert not SLOW_OPERATORS.search(plan_of(QUERIES[name](spark, supplied)))


def test_outage_spells_group_and_sort_only_the_days_around_outages(
    spark, supplied, plan_of
):
    plan = plan_of(QUERIES["item_outage_spells"](spark, supplied))
    operators = re.findall(
        r"^\(\d+\) (Scan|Sort|\w*Exchange|\w+Aggregate|\w+Join)\b", plan, re.M
    )
    reading_ops = ["Scan", "Exchange"]
    outage_ops = ["Scan", "HashAggregate", "Exchange", "HashAggregate"]
    assert operators[:8] == [*reading_ops, *outage_ops, "Exchange", "ShuffledHashJoin"]
    assert operators.count("Sort") == 1


def test_outage_spells_use_skew_join_for_heavily_duplicated_reading(
    spark, no_facts, plan_of
):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    reading = make_item("2025-01-02", 0.0, mar_reason_id=1)
    duplicates_df = session.range(0, 40_000, numPartitions=8).select(
        *[
            lit(reading[f.name]).cast(f.dataType).alias(f.name)
            for f in SCHEMAS["mar_items"]
        ]
    )
    warehouse = Warehouse.from_folder(session, no_facts).with_tables(
        mar_items=materialize(duplicates_df)
    )
    spells_df = QUERIES["item_outage_spells"](session, warehouse)
    assert [row.spell_days for row in spells_df.collect()] == [1]
    assert "skew=true" in plan_of(spells_df)


def test_kitchen_load_shuffles_tickets_once_and_never_shuffles_events(
    spark_without_broadcast, supplied, plan_of
):
    load_df = QUERIES["kitchen_load_at_accept"](spark_without_broadcast, supplied)
    load_df.collect()
    plan = plan_of(load_df)
    executed_exchanges = re.findall(
        r"- Exchange (\(\d+\))", plan.split("== Initial Plan ==")[0]
    )
    shuffle_inputs = [
        plan.split(f"{node} Exchange\n")[1].splitlines()[0]
        for node in executed_exchanges
    ]
    assert len(re.findall(r"\bserving_seconds#", " ".join(shuffle_inputs))) == 1


def test_merging_orders_never_joins_or_broadcasts_raw_rows(
    spark, messy, tmp_path, plan_of, monkeypatch
):
    batch_df = Warehouse.from_folder(spark, messy).table("platform_orders")
    orders = CurrentOrders(spark, str(tmp_path))
    plans = []
    orders.merge(batch_df, 0)
    monkeypatch.setattr(KeyedTable, "upsert", lambda _, df: plans.append(plan_of(df)))
    orders.merge(batch_df, 1)
    [plan] = plans
    assert "Join" in plan and not find_table_scans(plan, "platform_orders")


def test_live_menu_status_never_sorts_or_shuffles_raw_readings(
    spark, messy, tmp_path, plan_of, monkeypatch
):
    warehouse = Warehouse.from_folder(spark, messy)
    job = LiveMenuStatus(warehouse, messy, str(tmp_path))
    plans = []
    monkeypatch.setattr(job.table, "upsert", lambda df, _: plans.append(plan_of(df)))
    job.apply(job.stream(warehouse), 0)
    [plan] = plans
    operators = re.findall(
        r"^\(\d+\) (Scan|Sort|Exchange|\w+Aggregate)\b", plan, re.MULTILINE
    )
    assert operators[:4] == ["Scan", "HashAggregate", "Exchange", "HashAggregate"]
    assert operators.count("Scan") == 1


def test_live_slow_serving_prunes_partitions_for_each_side(
    spark, messy, tmp_path, plan_of, monkeypatch
):
    warehouse = Warehouse.from_folder(spark, messy)
    job = LiveSlowServing(warehouse, messy, str(tmp_path))
    plans = []
    monkeypatch.setattr(job.table, "upsert", lambda df, _: plans.append(plan_of(df)))
    job.apply(job.stream(warehouse), 0)
    [plan] = plans
    assert re.findall(r"PartitionFilters: .*side#\d+ = (\w+)", plan) == [
        "sales",
        "platform",
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


@pytest.mark.parametrize(
    "name",
    [
        "cancellation_bursts",
        "serving_time_detail",
        "slow_serving_share",
        "weekly_report_by_store_id",
        "serving_exclusion_funnel",
        "top_unavailable_items",
        "cross_channel_menu_mismatch",
        "prep_time_model",
        "cancellation_risk_model",
    ],
)
def test_hot_key_detection_does_not_recompute_shuffles(
    spark_without_broadcast, messy, monkeypatch, plan_of, name
):
    captured_dfs = []
    original_frequent_values = joins.frequent_values

    def spy_frequent_values(df, column, share):
        captured_dfs.append(df)
        return original_frequent_values(df, column, share)

    monkeypatch.setattr(joins, "frequent_values", spy_frequent_values)
    QUERIES[name](spark_without_broadcast, messy)
    assert captured_dfs and not any(
        "hashpartitioning" in plan_of(df) for df in captured_dfs
    )
