"""Harmonic bin packing (Lee and Lee, 1985) of tokenized documents into fixed-length sequences.

A piece longer than 1/(j + 1) of a sequence, and no longer than 1/j, belongs to size class j, and
every j pieces of class j form a sequence. Pieces are never compared, so each task assigns its own
pieces using only the per-class counts of the preceding partitions.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    raise_error,
    struct,
    when,
)

from storekpi.llm.encoding import ENCODING_SLICE_BYTES, load_encoder
from storekpi.llm.frames import PassthroughColumns, RowNumbering
from storekpi.llm.ragged import Ragged
from storekpi.llm.tasks import Batches, Columns, map_batches, text_slices
from storekpi.sources.literals import create_literal_table

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, max_gap: int = 8
) -> DataFrame:
    """Tokenize each full `text`, append `end_id` and split the ids into pieces that pack well.

    A document's remainder stays in one piece if it is at most `max_gap` tokens shorter than its
    class's slot size. Otherwise the largest piece that exactly fills a slot is split off first.
    If `max_gap` equals `capacity`, only documents longer than a sequence are split.

    Returns `doc_id`, `start`, `length`, `doc_tokens`, and `ids` as little-endian unsigned 32-bit
    integers. Every row is a document, even if its id is null or duplicated. A null or empty text
    yields only `end_id`. Other columns are ignored.
    """
    tokenize = partial(
        _tokenize_and_split_batches, tokenizer, end_id, capacity, max_gap
    )
    return map_batches(
        docs.select(col("doc_id").cast("bigint"), "text"), tokenize, _PIECES_SCHEMA
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, both contiguous from 0.

    Each `length` must be between 1 and `capacity`, or the job fails. Existing `sequence_id` and
    `offset` columns are overwritten, and all others are preserved. Duplicate rows are separate
    pieces. The final, partial sequences of all classes are merged using first-fit decreasing.
    """
    passthrough = PassthroughColumns(pieces, None, ["sequence_id", "offset"])
    is_valid = col("length").between(1, capacity)
    length_error = raise_error(f"Pieces must be from 1 to {capacity} tokens long")
    classified = pieces.select(
        *passthrough.hide(),
        col("length").cast("bigint"),
        when(is_valid, expr(f"{capacity} div length"))
        .otherwise(length_error)
        .alias("class"),
    )
    numbering = RowNumbering(classified, "class")
    plan = _plan_classes(numbering.counts(), capacity)
    schema = "class bigint, in_full bigint, first bigint, shared bigint"
    # Safe to broadcast: there are fewer than 2 * sqrt(capacity) size classes.
    size_classes = broadcast(create_literal_table(pieces.sparkSession, plan, schema))
    sequence_id_sql = "if(position < in_full, first + position div class, shared)"
    end_sql = "sum(length) OVER (PARTITION BY sequence_id ORDER BY class, position)"
    return (
        numbering.rows()
        .join(size_classes, "class")
        .withColumn("sequence_id", expr(sequence_id_sql))
        .select(
            *passthrough.restore(), "sequence_id", expr(f"{end_sql} - length AS offset")
        )
    )


def assemble_sequences(
    assigned_pieces: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Build each sequence's `ids`, padded to `capacity`, with per-piece `doc_ids` and `lengths`."""
    pieces = array_sort(collect_list(struct("offset", "length", "doc_id", "ids")))
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    padding = pad_id.to_bytes(4, "little").hex()
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .withColumn("ids", ids)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            f"rpad(ids, {4 * capacity}, X'{padding}') AS ids",
        )
    )


def piece_lengths(tokens: int, capacity: int, max_gap: int) -> list[int]:
    """Return the piece lengths for a document with the given token count."""
    num_full, remainder = divmod(tokens, capacity)
    return [capacity] * num_full + list(_split_remainder(remainder, capacity, max_gap))


@cache
def _split_remainder(tokens: int, capacity: int, max_gap: int) -> tuple[int, ...]:
    if not tokens:
        return ()
    size_class = capacity // tokens
    if capacity // size_class - tokens <= max_gap:
        return (tokens,)
    slot_size = capacity // (size_class + 1)
    return (slot_size, *_split_remainder(tokens - slot_size, capacity, max_gap))


def _tokenize_and_split_batches(
    tokenizer: str, end_id: int, capacity: int, max_gap: int, batches: Batches
) -> Iterator[Columns]:
    for batch in text_slices(batches, ENCODING_SLICE_BYTES):
        ids = load_encoder(tokenizer).encode(batch["text"], end_id)
        sizes = Ragged.of_rows(
            [piece_lengths(n, capacity, max_gap) for n in ids.lengths.tolist()]
        )
        pieces = Ragged.of_lengths(ids.values, sizes.values)
        doc_idx = sizes.owners
        yield {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": pieces.offsets[:-1] - ids.offsets[doc_idx],
            "length": sizes.values,
            "doc_tokens": ids.lengths[doc_idx],
            "ids": pieces.to_binary(),
        }


def _plan_classes(
    counts: dict[int, int], capacity: int
) -> list[tuple[int, int, int, int]]:
    """Allocate sequence ids to each size class.

    Each tuple holds the class, its number of pieces in full sequences, the id of its first full
    sequence, and the id of the shared sequence that takes its remaining pieces.
    """
    *start_ids, num_full = accumulate(
        (count // j for j, count in sorted(counts.items())), initial=0
    )
    remainders = {j: count % j * (capacity // j) for j, count in sorted(counts.items())}
    loads, shared_ids = [0] * len(remainders), {}
    for j in sorted(remainders, key=remainders.get, reverse=True):
        index = next(
            index
            for index, load in enumerate(loads)
            if load + remainders[j] <= capacity
        )
        loads[index] += remainders[j]
        shared_ids[j] = num_full + index
    return [
        (j, counts[j] // j * j, start, shared_ids[j])
        for j, start in zip(remainders, start_ids)
    ]
