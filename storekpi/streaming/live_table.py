"""Base class and helpers for live tables: file stream sources with exactly-once upserts."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import ClassVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from storekpi.concurrency import map_concurrently
from storekpi.session import set_if_unset
from storekpi.sources.folders import create_scratch_folder
from storekpi.sources.footers import IncrementalSchemaValidator
from storekpi.sources.keyed_table import KeyedTable
from storekpi.sources.warehouse import Warehouse, stream_parquet, table_path

DEFAULT_RESTARTS = (datetime(2025, 7, 1, tzinfo=UTC),)

# Maximum input size per table in each micro-batch when processing a backlog.
DEFAULT_BATCH_BYTES = 64 << 30

# Keep state on disk rather than on the heap, checkpoint only each batch's changes, and disable
# state row counting to avoid a read before every write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable(ABC):
    """A materialized table that is updated incrementally by a streaming query.

    New Parquet files for the `inputs` are read from `<inbox>/<table>.parquet`; all other tables
    come from the warehouse and are static. The table and the stream's checkpoint are stored
    under `<output>/<name>`. Each micro-batch is one upsert versioned by batch ID, which makes
    retries idempotent. A file with a missing column or type mismatch fails the stream before
    its batch writes anything.
    """

    name: ClassVar[str]
    inputs: ClassVar[tuple[str, ...]]
    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]
    storage: ClassVar[type[KeyedTable]] = KeyedTable

    def __init__(self, warehouse: Warehouse, inbox: str, output: str):
        self.warehouse = warehouse
        self.inbox = inbox
        self.folder = f"{output}/{self.name}"
        self.table = self.storage(
            warehouse.spark, f"{self.folder}/table", self.schema, self.keys
        )
        self._checks = [
            IncrementalSchemaValidator(warehouse.spark, table_path(inbox, name), name)
            for name in self.inputs
        ]

    @abstractmethod
    def stream(self, warehouse: Warehouse) -> DataFrame:
        """Build the streaming DataFrame from a warehouse in which the `inputs` are streams."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch as a single upsert with version `batch_id`."""
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def start(
        self, every: str | None = None, batch_bytes: int = DEFAULT_BATCH_BYTES
    ) -> StreamingQuery:
        """Resume from the checkpoint with trigger interval `every`, or `availableNow` if unset."""
        spark = self.warehouse.spark
        streams = {
            name: stream_parquet(spark, self.inbox, name, batch_bytes)
            for name in self.inputs
        }
        writer = (
            self.stream(self.warehouse.with_tables(**streams))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**{"processingTime": every} if every else {"availableNow": True})
            .foreachBatch(self._apply_once)
        )
        # A query captures its config at startup, so the session config can be restored afterwards.
        temp_conf_keys = set_if_unset(spark, _STATE_SETTINGS)
        try:
            return writer.start()
        finally:
            for key in temp_conf_keys:
                spark.conf.unset(key)

    def catch_up(self) -> None:
        """Process all available data, then stop. Raise `SchemaError` on an invalid file schema."""
        try:
            self.start().awaitTermination()
        except StreamingQueryException:
            self._check_arrivals()
            raise

    def _check_arrivals(self) -> None:
        map_concurrently(
            self.warehouse.spark, IncrementalSchemaValidator.run, self._checks
        )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        self._check_arrivals()
        if batch_id > self.table.version():
            self.apply(batch_df, batch_id)
        else:
            # The batch is already committed, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()


def replay(
    table_cls: type[LiveTable],
    warehouse: Warehouse,
    restarts: Sequence[datetime],
    **options,
) -> DataFrame:
    """Replay a warehouse's history into a new live table in arrival order and return the result.

    Source rows are replayed unchanged. At each timestamp in `restarts` the query stops and a new
    one resumes from the checkpoint, as it would after a deployment or an outage.
    """
    folder = create_scratch_folder(warehouse.spark, table_cls.name)
    inbox = f"{folder}/inbox"
    for increment in warehouse.deliveries(restarts):
        _append_to_inbox(increment, table_cls.inputs, inbox)
        live_table = table_cls(warehouse, inbox, folder, **options)
        live_table.catch_up()
    return live_table.read()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for one batch. This also gives join planning its actual size."""
    frame.persist().write.format("noop").mode("append").save()
    try:
        yield frame
    finally:
        frame.unpersist()


def _append_to_inbox(warehouse: Warehouse, tables: Sequence[str], inbox: str) -> None:
    def append_table(name: str) -> None:
        warehouse.table(name).write.mode("append").parquet(table_path(inbox, name))

    map_concurrently(warehouse.spark, append_table, tables)
