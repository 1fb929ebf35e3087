"""File storage for a corpus as a single stream of token ids, with random access to any token."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from storekpi.llm.addressable_codes import CHUNK_WIDTHS, Segment, encode_segment
from storekpi.llm.encoding import ENCODING_SLICE_BYTES, load_encoder
from storekpi.llm.files import open_file, publish
from storekpi.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    find_run_boundaries,
    text_slices,
)
from storekpi.operators.joins import join_dimension
from storekpi.operators.running import with_running_totals
from storekpi.session import get_shuffle_partitions
from storekpi.sources.folders import to_qualified_uri, materialize, create_empty_folder

_SEGMENTS_SCHEMA = (
    "part int, file string, at bigint, n_bytes bigint, n_docs bigint, n_tokens bigint"
)

# Bin size, in tokens, for matching positions to segments with an equi-join instead of a range join.
_TOKEN_RANGE_SIZE = 1 << 20


class TokenStore:
    """A folder of directly addressable code (DAC) files and a Parquet index of their segments.

    Tasks access the files through PyArrow, so the folder may be on HDFS, S3, GCS or a mount shared
    by all nodes. The index is written last: a store without one is incomplete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer: str,
        end_id: int,
        chunk_bits: int = 8,
        segment_text_bytes: int = ENCODING_SLICE_BYTES,
    ) -> TokenStore:
        """Tokenize each `text` in full, append `end_id` and store the ids in `doc_id` order.

        `folder` must be new or empty. All rows are stored, including duplicates; other columns are
        ignored. A null or empty text is stored as just `end_id`. Null `doc_id` values sort first,
        and ties are broken by a hash of the text. A text is never split across segments,
        regardless of its length. Empty input produces an empty store.
        """
        if chunk_bits not in CHUNK_WIDTHS:
            raise ValueError(f"chunk_bits must be one of {CHUNK_WIDTHS}")
        spark = docs.sparkSession
        output_dir = create_empty_folder(spark, folder)
        write_partition = partial(
            _write_file, output_dir, tokenizer, end_id, chunk_bits, segment_text_bytes
        )
        # Using the input partition id as the last key lets duplicate rows spread across files.
        sort_keys = ["doc_id", "text_hash", "origin"]
        sorted_df = (
            docs.select(col("doc_id").cast("bigint"), "text")
            .withColumns(
                {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
            )
            .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        segments = materialize(
            map_batches(sorted_df, write_partition, _SEGMENTS_SCHEMA)
        )
        (
            with_running_totals(segments, [], "at", col("part"), sums=["n_tokens"])
            .withColumn("start", col("n_tokens_so_far") - col("n_tokens"))
            .drop("n_tokens_so_far")
            .write.parquet(f"{folder}/index")
        )
        return cls(spark, folder)

    def segments(self) -> DataFrame:
        """Return each segment's `file`, byte offset (`at`), sizes and token offset (`start`)."""
        reader = self._spark.read.schema(f"{_SEGMENTS_SCHEMA}, start bigint")
        return reader.parquet(f"{self._folder}/index")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, token stream offset (`start`), `n_tokens` and `ids`.

        `ids` holds little-endian uint32 values.
        """
        segments = self.segments().repartitionByRange(
            get_shuffle_partitions(self._spark), "start"
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(segments, partial(_read_documents, self._uri()), schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each `position`, dropping null and out-of-range positions."""
        binned_segments = self.segments().withColumn(
            "stretch",
            expr(
                f"explode(sequence(start div {_TOKEN_RANGE_SIZE}, (start + n_tokens) div {_TOKEN_RANGE_SIZE}))"
            ),
        )
        binned_positions = positions.selectExpr(
            "bigint(position)", f"position div {_TOKEN_RANGE_SIZE} AS stretch"
        )
        matched_df = (
            join_dimension(binned_positions, binned_segments, "stretch")
            .where("position >= start AND position < start + n_tokens")
            .select("position", "file", "at", "start")
            .sortWithinPartitions("position")
        )
        schema = "position bigint, token_id bigint"
        return map_batches(matched_df, partial(_read_tokens, self._uri()), schema)

    def _uri(self) -> str:
        return to_qualified_uri(self._spark, self._folder)


def _write_file(
    folder: str,
    tokenizer: str,
    end_id: int,
    chunk_bits: int,
    text_bytes: int,
    batches: Batches,
) -> Iterator[Columns]:
    slices = text_slices(batches, text_bytes)
    if (first_slice := next(slices, None)) is None:
        return
    encoder = load_encoder(tokenizer)
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}.dac"
    segment_sizes = []
    with publish(f"{folder}/{file_name}") as stream:
        for batch in chain([first_slice], slices):
            token_ids = encoder.encode(batch["text"], end_id)
            segment = encode_segment(batch["doc_id"], token_ids, chunk_bits)
            stream.write(segment)
            segment_sizes.append((len(segment), len(batch), len(token_ids.values)))
    n_bytes, n_docs, n_tokens = np.array(segment_sizes).T
    yield {
        "part": [partition_id] * len(segment_sizes),
        "file": [file_name] * len(segment_sizes),
        "at": np.cumsum(n_bytes) - n_bytes,
        "n_bytes": n_bytes,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }


def _read_documents(folder: str, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for entry in batch.to_pylist():
            with open_file(f"{folder}/{entry['file']}") as file:
                doc_ids, token_ids = _open_segment(file, entry["at"]).documents()
            yield {
                "doc_id": doc_ids,
                "start": entry["start"] + token_ids.offsets[:-1],
                "n_tokens": token_ids.lengths,
                "ids": token_ids.to_binary(),
            }


def _read_tokens(folder: str, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        boundaries = find_run_boundaries(batch["start"].to_numpy())
        for start, end in zip(boundaries, boundaries[1:]):
            [entry] = batch.slice(start, 1).to_pylist()
            positions = batch["position"][start:end].to_pylist()
            with open_file(f"{folder}/{entry['file']}") as file:
                segment = _open_segment(file, entry["at"])
                token_ids = [
                    segment.token(position - entry["start"]) for position in positions
                ]
            yield {"position": positions, "token_id": token_ids}


def _open_segment(file: pa.NativeFile, segment_offset: int) -> Segment:
    return Segment(lambda offset, size: file.read_at(size, segment_offset + offset))
