"""Tests for reading source tables, exporting CSV files and upserting into keyed tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error, when

from storekpi import Rules, SchemaError, Warehouse
from storekpi.jobs.exports import export_monthly_report, export_weekly_report
from storekpi.jobs.load import LoadedFacts
from storekpi.sources import folders
from storekpi.sources.folders import materialize, replacing, get_shared_folder
from storekpi.sources.keyed_table import DELETED_COLUMN, CounterTable, KeyedTable
from storekpi.sources.literals import create_literal_table
from storekpi.sources.sheets import write_csv_export
from storekpi.streaming.prep_time import LivePrepTime
from tests.support.comparison import rows_of
from tests.support.tables import make_order, utc, write_rows

KEY_VALUE_SCHEMA = "key bigint, value string"


def rewrite_table(folder: str, table_name: str, transform) -> None:
    file = Path(folder, f"{table_name}.parquet")
    pq.write_table(transform(pq.read_table(file)), file)


def test_missing_column_fails_report_before_writing(spark, tables, tmp_path):
    folder = tables()
    rewrite_table(
        folder, "reviews", lambda table: table.drop_columns("review_category")
    )
    with pytest.raises(SchemaError, match="reviews: review_category is missing"):
        export_weekly_report(spark, folder, str(tmp_path), 2025)
    assert not list(tmp_path.iterdir())


def test_type_mismatch_is_reported_for_previously_validated_table(spark, tables):
    folder = tables()
    Warehouse.from_folder(spark, folder).table("stores")
    rewrite_table(
        folder,
        "stores",
        lambda table: table.set_column(0, "id", table["id"].cast(pa.string())),
    )
    with pytest.raises(SchemaError, match="stores: id is string, not bigint"):
        Warehouse.from_folder(spark, folder).table("stores")


def write_order_files(tables, subfolder: str) -> Path:
    """Write three valid platform order files to the subfolder and return the table directory."""
    orders_dir = Path(tables(platform_orders=None), "platform_orders.parquet")
    for name in "klm":
        write_rows(
            orders_dir / subfolder / f"{name}.parquet",
            "platform_orders",
            [make_order(name)],
        )
    return orders_dir


def add_file_without_durations(file: Path) -> None:
    write_rows(file, "platform_orders", [make_order("bad")])
    pq.write_table(
        pq.ParquetFile(file).read().drop_columns("kitchen_preparation_duration"), file
    )


@pytest.mark.parametrize(
    "good, bad", [("", "a"), ("", "z [1]"), ("day=1", "day=1/x"), ("d=1", "d=2/x")]
)
def test_one_invalid_file_fails_every_job_even_after_successful_read(
    spark, tables, tmp_path, good, bad
):
    orders_dir = write_order_files(tables, good)
    source_dir = str(orders_dir.parent)
    output_dir = str(tmp_path)
    assert (
        Warehouse.from_folder(spark, source_dir).table("platform_orders").count() == 3
    )

    add_file_without_durations(orders_dir / f"{bad}.parquet")
    for job in (
        lambda: export_weekly_report(spark, source_dir, output_dir, 2025),
        lambda: export_monthly_report(spark, source_dir, output_dir, 2025),
        lambda: LoadedFacts(spark, output_dir).load(source_dir),
    ):
        with pytest.raises(
            SchemaError, match="kitchen_preparation_duration is missing"
        ) as error:
            job()
        assert str(error.value).endswith(f"/{bad}.parquet")
    assert not list(tmp_path.iterdir())


def test_files_may_differ_in_extra_columns_but_not_in_types(spark, tables):
    orders_dir = write_order_files(tables, "")
    table = pq.read_table(orders_dir / "k.parquet")
    pq.write_table(
        table.add_column(0, "note", table["status"]), orders_dir / "extra.parquet"
    )
    assert (
        Warehouse.from_folder(spark, orders_dir.parent).table("platform_orders").count()
        == 4
    )
    pq.write_table(
        table.set_column(1, "merchant_id", table["status"]), orders_dir / "l.parquet"
    )
    with pytest.raises(
        SchemaError, match="merchant_id is string, not bigint in .*/l.parquet"
    ):
        Warehouse.from_folder(spark, orders_dir.parent).table("platform_orders")


def test_late_arriving_invalid_file_fails_stream(spark, tables, tmp_path):
    orders_dir = write_order_files(tables, "")
    source_dir = str(orders_dir.parent)
    stream = LivePrepTime(
        Warehouse.from_folder(spark, source_dir), source_dir, str(tmp_path)
    )
    stream.catch_up()
    add_file_without_durations(orders_dir / "late.parquet")
    with pytest.raises(
        SchemaError, match="kitchen_preparation_duration is missing in .*/late"
    ):
        stream.catch_up()
    assert stream.table.version() == 0


def test_folder_replacement_rolls_back_when_move_fails(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "output")
    original_move = folders._move
    spark.range(1).write.parquet(folder)

    def fail_staging_move(filesystem, source, target):
        if "draft" in source.getName():
            raise OSError("refused")
        original_move(filesystem, source, target)

    monkeypatch.setattr(folders, "_move", fail_staging_move)
    with pytest.raises(OSError, match="refused"), replacing(
        spark, folder
    ) as staging_dir:
        spark.range(5).write.parquet(staging_dir)
    assert spark.read.parquet(folder).count() == 1 and not list(
        tmp_path.glob(".draft*")
    )


def test_extra_columns_are_ignored(spark, tables):
    folder = tables()
    rewrite_table(
        folder, "channels", lambda table: table.add_column(0, "note", table["name"])
    )
    assert Warehouse.from_folder(spark, folder).table("channels").columns == [
        "id",
        "name",
    ]


def test_reads_tables_from_catalog(spark):
    channels_df = create_literal_table(
        spark, [("App", 4, 0)], "name string, id bigint, extra int"
    )
    channels_df.createOrReplaceGlobalTempView("channels")
    assert rows_of(Warehouse.from_catalog(spark, "global_temp").table("channels")) == [
        (4, "App")
    ]


def test_deliveries_split_at_cutoff_without_dropping_rows(spark, tables):
    cutoff = utc("2025-03-01")
    folder = tables(
        platform_orders=[make_order("early"), make_order("at cutoff", cutoff)]
    )
    batches = Warehouse.from_folder(spark, folder).deliveries([cutoff])
    external_ids = [
        rows_of(batch.table("platform_orders").select("external_id"))
        for batch in batches
    ]
    assert external_ids == [[("early",)], [("at cutoff",)]]


def test_loads_rules_from_toml(tmp_path):
    file = tmp_path / "rules.toml"
    file.write_text(
        'zone = "Asia/Makassar"\nexcused_cancellations = [["buyer", "mistake"]]'
    )
    expected = Rules(
        zone="Asia/Makassar", excused_cancellations=(("buyer", "mistake"),)
    )
    assert Rules.from_toml(file) == expected


def test_session_config_overrides_library_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


# Synthetic names that exercise CSV quoting, escaping, encoding and null handling.
CSV_EDGE_CASES = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "#a",
    "\n",
    "a\r\nb",
    "\r",
    "東🌶",
]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text(' ,"\\\r\n\t#aé﻿', max_size=5), min_size=20))
@example(CSV_EDGE_CASES)
@example(["null", "NULL", "\\N", "x" * 100_000])
def test_csv_export_round_trips_exactly(spark, tmp_path_factory, names):
    rows = [(name, index, name, index / 7) for index, name in enumerate(names)]
    input_df = create_literal_table(
        spark, rows, "first string, number bigint, name string, figure double"
    )
    round_trip_df = write_csv_export(
        input_df.coalesce(1), str(tmp_path_factory.mktemp("sheet") / "rows")
    )
    assert rows_of(round_trip_df) == rows


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_keyed_table_keeps_latest_value_per_key_across_snapshots(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_changes=2)
    assert table.version() == -1 and table.read().isEmpty()
    expected = {}
    for changes in ({1: "a", 2: "b"}, {2: None, 3: "c"}, {2: "d"}, {}, {1: "e"}):
        table.upsert(create_literal_table(spark, changes.items(), KEY_VALUE_SCHEMA))
        expected.update(changes)
        assert sorted(rows_of(table.read())) == sorted(expected.items())
    assert table.version() == 4
    assert len(table.superseded_folders()) == 3


def test_deleted_keys_are_hidden_until_reinserted_and_purged_from_next_snapshot(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_changes=2)
    for changes, expected_keys in [
        ({1: 0, 2: 0, 3: 1}, [1, 2]),
        ({1: 1}, [2]),
        ({1: 0, 2: 1}, [1]),
        ({}, [1]),
    ]:
        rows = [(key, "value", bool(deleted)) for key, deleted in changes.items()]
        table.upsert(
            create_literal_table(
                spark, rows, f"{KEY_VALUE_SCHEMA}, {DELETED_COLUMN} boolean"
            )
        )
        assert sorted(rows_of(table.read())) == [
            (key, "value") for key in expected_keys
        ]
    assert spark.read.parquet(*table.read().inputFiles()).count() == 1


def test_counter_table_sums_increments_across_snapshots(spark, tmp_path):
    schema = "key string, total bigint"
    table = CounterTable(spark, str(tmp_path), schema, ["key"], max_changes=1)
    for increments in ({"a": 1}, {"a": 2, "b": 5}, {"b": 1}, {"a": 4}):
        table.upsert(create_literal_table(spark, increments.items(), schema))
    assert sorted(rows_of(table.read())) == [("a", 7), ("b", 6)]


def test_keyed_table_skips_already_committed_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(
        create_literal_table(spark, [(1, "first")], KEY_VALUE_SCHEMA), version=7
    )
    table.upsert(
        create_literal_table(spark, [(1, "again")], KEY_VALUE_SCHEMA), version=7
    )
    assert rows_of(table.read()) == [(1, "first")]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_literal_table(spark, [(1, "kept")], KEY_VALUE_SCHEMA))
    failing_expr = when(col("id") < 7, "lost").otherwise(raise_error("stopped midway"))
    with pytest.raises(Exception, match="stopped midway"):
        table.upsert(
            spark.range(8).select(col("id").alias("key"), failing_expr.alias("value"))
        )
    assert rows_of(table.read()) == [(1, "kept")]
    table.upsert(create_literal_table(spark, [(2, "next")], KEY_VALUE_SCHEMA))
    assert sorted(rows_of(table.read())) == [(1, "kept"), (2, "next")]
