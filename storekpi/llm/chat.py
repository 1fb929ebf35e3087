"""Build training samples from multi-party dialogues, one per speaker's perspective."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from storekpi.llm.encoding import load_encoder
from storekpi.llm.frames import text_or_empty
from storekpi.llm.ragged import Ragged
from storekpi.llm.tasks import Batches, Columns, map_batches, text_slices
from storekpi.sources.folders import materialize

SYSTEM = "system"

# Special tokens that delimit a message in the ChatML format.
MESSAGE_START_TOKEN = "<|im_start|>"
MESSAGE_END_TOKEN = "<|im_end|>"

# Per-message overhead added to the text size, which bounds the number of messages in a part.
_MESSAGE_BYTES = 256


def render_dialogue_perspectives(
    messages: DataFrame, turns_per_part: int = 512, part_bytes: int = 4 << 20
) -> DataFrame:
    """Render each dialogue (`conv_id`, `turn`, `role`, `text`) as ChatML, once per participant.

    Every role except "system" is a participant. The role in `perspective` is rendered as the
    assistant, and the others as users named after their role. `loss_spans` is the loss mask:
    zero-based, half-open code point ranges in `text` that cover the assistant's messages and end
    tokens. `loss_chars` is their total length.

    Dialogues are split into parts of `turns_per_part` turn numbers, so most have one row per
    perspective. A part larger than `part_bytes` is split by turn and then into pieces.
    Concatenating the parts ordered by `first_turn` (nulls last) and `piece` gives the full dialogue.

    Rows are deduplicated, null turns sort last, and messages within a turn are ordered by MD5
    hash. Null text is treated as empty. A null role is an unnamed user and has no perspective.
    Null ids form one dialogue. "<|" in the data is escaped as "< |" to prevent special token
    injection, and whitespace in names becomes "_". Empty input and dialogues without participants
    produce no rows. Other columns are ignored.
    """
    index = floor(col("turn") / turns_per_part).alias("index")
    df = messages.select(
        struct("conv_id", index).alias("section"),
        isnull("turn").alias("unnumbered"),
        col("turn").cast("bigint"),
        md5(concat_ws("\n", "role", text_or_empty("text"))).alias("tie"),
        "role",
        text_or_empty("text").alias("text"),
    )
    df = _with_part_key(df, part_bytes)

    message = struct("unnumbered", "turn", "tie", "role", "text")
    parts = df.groupBy("part").agg(array_sort(collect_set(message)).alias("messages"))
    dialogue_key = struct("part.section.conv_id").alias("dialogue")
    speakers = df.where(col("role") != SYSTEM).select(dialogue_key, "role").distinct()
    part_speakers = (
        df.select(dialogue_key, "part").distinct().join(speakers, "dialogue")
    )

    # Join on the grouping key to avoid shuffling the texts a second time.
    rendered = parts.join(
        part_speakers.selectExpr("part", "role AS perspective"), "part"
    ).withColumn(
        "lines",
        transform("messages", lambda msg: _render_message(msg, col("perspective"))),
    )
    lengths = transform("loss_spans", lambda span: span["end"] - span["start"])
    return rendered.select(
        "part.section.conv_id",
        "perspective",
        col("messages")[0]["turn"].alias("first_turn"),
        "part.piece",
        size("messages").cast("bigint").alias("n_messages"),
        array_join("lines.text", "").alias("text"),
        _loss_spans(col("lines")).alias("loss_spans"),
    ).withColumn(
        "loss_chars", aggregate(lengths, lit(0).cast("bigint"), lambda a, b: a + b)
    )


def with_token_masks(rendered: DataFrame, tokenizer: str) -> DataFrame:
    """Add `token_ids` for each rendered `text` and a `loss_mask` that is true within `loss_spans`.

    Texts are split at span boundaries before encoding, so no token is partially masked.
    """
    rendered = rendered.drop("token_ids", "loss_mask")
    token_schema = StructType.fromDDL("token_ids array<int>, loss_mask array<boolean>")
    return map_batches(
        rendered,
        partial(_tokenize, tokenizer),
        StructType([*rendered.schema, *token_schema]),
    )


def _with_part_key(df: DataFrame, part_bytes: int) -> DataFrame:
    """Add `part`, a grouping key that bounds the amount of text per group."""
    pieces = ceil(F.sum(octet_length("text") + _MESSAGE_BYTES) / part_bytes).alias(
        "pieces"
    )
    oversized = materialize(df.groupBy("section").agg(pieces).where("pieces > 1"))
    hash_fraction = conv(substring("tie", 1, 8), 16, 10).cast("bigint") / (1 << 32)
    part_key = struct(
        "section",
        when(isnotnull("pieces"), col("turn")).alias("turn"),
        zeroifnull(floor(hash_fraction * col("pieces"))).alias("piece"),
    )
    # Oversized sections are rare. If there are many, adaptive execution handles the join skew.
    return df.join(oversized, "section", "left").withColumn("part", part_key)


def _render_message(message: Column, perspective: Column) -> Column:
    """Return a struct of the ChatML `text`, its `header` length, and `own` (is the assistant's)."""
    role = message["role"]
    is_own = role.eqNullSafe(perspective)
    name = concat(
        lit(" name="), regexp_replace(_escape_special_tokens(role), r"\s", "_")
    )
    speaker = (
        when(is_own, "assistant")
        .when(role == SYSTEM, SYSTEM)
        .otherwise(concat(lit("user"), text_or_empty(name)))
    )
    header = concat(lit(MESSAGE_START_TOKEN), speaker, lit("\n"))
    text = concat(
        header, _escape_special_tokens(message["text"]), lit(MESSAGE_END_TOKEN + "\n")
    )
    return struct(
        text.alias("text"), length(header).alias("header"), is_own.alias("own")
    )


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|"), lit("< |"))


def _loss_spans(lines: Column) -> Column:
    def accumulate_spans(acc: Column, line: Column) -> Column:
        end = acc["at"] + length(line["text"])
        span = struct(
            (acc["at"] + line["header"]).alias("start"), (end - 1).alias("end")
        )
        prev_spans = acc["spans"]
        spans = when(line["own"], array_append(prev_spans, span)).otherwise(prev_spans)
        return struct(end.alias("at"), spans.alias("spans"))

    schema = "struct<at: bigint, spans: array<struct<start: bigint, end: bigint>>>"
    return aggregate(lines, struct(lit(0), array()).cast(schema), accumulate_spans)[
        "spans"
    ]


def _tokenize(tokenizer: str, batches: Batches) -> Iterator[Columns]:
    for batch in text_slices(batches):
        segments, in_span, row_offsets = [], [], [0]
        for text, spans in zip(
            batch["text"].to_pylist(), batch["loss_spans"].to_pylist()
        ):
            bounds = [
                0,
                *[span[field] for span in spans for field in ("start", "end")],
                len(text),
            ]
            segments += [text[start:end] for start, end in zip(bounds, bounds[1:])]
            in_span += [False, *[True, False] * len(spans)]
            row_offsets.append(len(segments))
        ids = load_encoder(tokenizer).encode(pa.array(segments))
        yield {
            **dict(zip(batch.column_names, batch.columns)),
            "token_ids": Ragged(
                ids.values.astype(np.int32), ids.offsets[row_offsets]
            ).to_lists(),
            "loss_mask": Ragged(
                np.repeat(in_span, ids.lengths), ids.offsets[row_offsets]
            ).to_lists(),
        }
