"""Read and write WARC archives, deduplicating identical payloads with revisit records."""

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    sha2,
    struct,
)

from storekpi.llm.files import open_file, publish
from storekpi.llm.frames import text_or_empty
from storekpi.llm.tasks import Batches, Columns, map_batches
from storekpi.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    Record,
    escape_uri,
    format_record,
    http_header,
    parse_records,
)
from storekpi.operators.joins import join_dimension
from storekpi.operators.totals import union_by_name
from storekpi.sources.folders import materialize, create_empty_folder

# Placeholder target URI for pages with a null URL.
UNKNOWN_URL = "about:blank"

_RECORD_COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "record_type": "string",
    "record_id": "string",
    "refers_to_record": "string",
    "stated_digest": "string",
    "date": "string",
    "http_header": "binary",
    "payload": "binary",
}

_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 3,
    as_captured: bool = False,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to `.warc.gz` files in a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the lowest
    `page_id` becomes a response record and the rest become revisit records. Duplicates are found
    by grouping only the headers by digest. `html` may be string or binary. Returns each `file`
    with its count of `responses` and `revisits`.

    Records are dated `captured_at` (default: now) and get the HTTP header of a UTF-8 page. With
    `as_captured`, non-null `date` and `http_header` values from `read_records` are preserved, and
    ties on id go to the earliest capture.

    Null `html` becomes an empty payload, a null URL becomes "about:blank", and invalid URI
    characters are percent-encoded. Null ids sort last and ties on id are broken by URL; among
    exact duplicate rows only one can be the response. Other columns are ignored, and empty input
    writes no files.
    """
    output_folder = create_empty_folder(pages.sparkSession, folder)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    capture_date, capture_header = [
        (col(name) if as_captured else lit(None))
        .cast(_RECORD_COLUMNS[name])
        .alias(name)
        for name in ("date", "http_header")
    ]
    captures = pages.select(
        struct(
            isnull("page_id").alias("unnumbered"),
            col("page_id").cast("bigint").alias("page_id"),
            capture_date,
            coalesce("url", lit(UNKNOWN_URL)).alias("url"),
            capture_header,
        ).alias("page"),
        sha2(payload, 256).alias("digest"),
        length(payload).cast("bigint").alias("payload_bytes"),
        payload.alias("payload"),
    )
    headers = captures.drop("payload").where(col("payload_bytes") >= min_revisit_bytes)
    revisits = materialize(_find_revisits(headers))

    revisit_keys = revisits.select("digest", "page").distinct()
    responses = join_dimension(
        captures, revisit_keys, ["digest", "page"], "left_anti", raw=revisits
    )
    # The anti-join also drops responses that have an exact duplicate row, so restore one copy.
    duplicate_keys = materialize(
        revisits.where("page = original").select("digest", "page").distinct()
    )
    if not duplicate_keys.isEmpty():
        restored = join_dimension(
            captures, duplicate_keys, ["digest", "page"], "left_semi", raw=revisits
        )
        responses = responses.unionByName(restored.distinct())

    records = union_by_name([responses, revisits]).selectExpr(
        "page.page_id",
        "page.url",
        "page.date",
        "page.http_header",
        "digest",
        "payload_bytes",
        "payload",
        "original.url AS refers_to",
        "original.date AS refers_to_date",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, output_folder, date, min_revisit_bytes, level
    )
    return materialize(
        map_batches(
            records, write_partition, "file string, responses bigint, revisits bigint"
        )
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the response and revisit records from a folder's `.warc` and `.warc.gz` files.

    Returns `page_id`, `url`, `record_type`, `record_id`, `refers_to_record`, the header's
    `stated_digest` and `date`, the `http_header`, and for responses the `payload` with its computed
    `payload_bytes` and `payload_digest` (SHA-256 in hex). Missing fields are null.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMNS.items()
    )
    files = reader.load(folder).select(col("_metadata.file_path").alias("uri"))
    return map_batches(files, _read_files, schema).withColumns(
        {
            "payload_bytes": length("payload").cast("bigint"),
            "payload_digest": sha2("payload", 256),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit from `read_records` to the response with the same `stated_digest`.

    The revisit inherits the response's `payload_bytes` and `payload_digest`, its `payload` unless
    that column was dropped, and its `page_id` as `refers_to`. If several responses match, the
    lowest `page_id` is used. Unmatched revisits have nulls in these columns.
    """
    records = materialize(records)
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)

    first_response = F.min(
        struct(isnull("page_id"), col("page_id").alias("refers_to"), *payload_columns)
    )
    originals = (
        responses.groupBy("stated_digest")
        .agg(first_response.alias("first"))
        .select(
            "stated_digest",
            "first.refers_to",
            *[f"first.{name}" for name in payload_columns],
        )
    )
    return union_by_name(
        [responses, join_dimension(revisits, originals, "stated_digest", "left")]
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, **write_options
) -> DataFrame:
    """Rewrite the archives in `source` with `write_archives`, deduplicating their payloads.

    Responses and revisits get new WARC headers, but keep their date and HTTP header. Other record
    types are dropped. The job fails if a revisit has no matching response in the archives, since
    its payload would be lost.
    """
    missing_response_error = raise_error(
        concat(lit("No response for revisit "), text_or_empty("record_id"))
    )
    pages = resolve_revisits(read_records(spark, source))
    pages = pages.withColumn("html", coalesce("payload", missing_response_error))
    return write_archives(pages, target, as_captured=True, **write_options)


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return all but the first header per digest, with the first one's page as `original`."""
    headers = materialize(headers.withColumn("serial", monotonically_increasing_id()))
    originals = (
        headers.groupBy("digest")
        .agg(
            F.min(struct("page", "serial")).alias("first"), count("*").alias("captures")
        )
        .where("captures > 1")
    )
    return (
        join_dimension(headers, originals, "digest")
        .where("serial <> first.serial")
        .select("page", "digest", "payload_bytes", col("first.page").alias("original"))
    )


def _write_file(
    folder: str, date: str, min_revisit_bytes: int, level: int, batches: Batches
) -> Iterator[Columns]:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    if (first_row := next(rows, None)) is None:
        return
    filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"

    def make_record_id(name: str) -> str:
        digest = hashlib.sha1(f"{folder} {date} {name}".encode()).digest()
        return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>"

    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": make_record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    counts = {"response": 0, "revisit": 0}
    with publish(f"{folder}/{filename}") as stream:
        stream.write(
            format_record(warcinfo, b"format: WARC File Format 1.1\r\n", level)
        )
        for row_index, row in enumerate(chain([first_row], rows)):
            (
                page_id,
                url,
                capture_date,
                header,
                digest,
                size,
                payload,
                refers_to,
                refers_to_date,
            ) = row
            record_type = "response" if refers_to is None else "revisit"
            # Derive a revisitable response's id from its digest so that any task can reference it.
            is_original = record_type == "response" and size >= min_revisit_bytes
            fields = {
                "WARC-Type": record_type,
                "WARC-Record-ID": make_record_id(
                    digest if is_original else f"{filename} {row_index}"
                ),
                "WARC-Warcinfo-ID": warcinfo["WARC-Record-ID"],
                "WARC-Date": capture_date or date,
                "WARC-Target-URI": escape_uri(url),
                "WARC-Payload-Digest": f"sha256:{digest}",
                "Page-ID": page_id,
                "Content-Type": "application/http; msgtype=response",
            }
            if record_type == "revisit":
                fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
                fields["WARC-Refers-To"] = make_record_id(digest)
                fields["WARC-Refers-To-Target-URI"] = escape_uri(refers_to)
                fields["WARC-Refers-To-Date"] = refers_to_date or date
            block = (header or http_header(size)) + (payload or b"")
            stream.write(format_record(fields, block, level))
            counts[record_type] += 1
    yield {
        "file": [filename],
        "responses": [counts["response"]],
        "revisits": [counts["revisit"]],
    }


def _read_files(batches: Batches) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
        with open_file(uri) as file:
            stream = (
                pa.CompressedInputStream(file, "gzip") if uri.endswith(".gz") else file
            )
            for record in parse_records(io.BufferedReader(stream, 1 << 20)):
                if record.fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_record_row(record))
                    buffered_bytes += len(record.block)
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield dict(zip(_RECORD_COLUMNS, zip(*rows)))
                    rows, buffered_bytes = [], 0
    if rows:
        yield dict(zip(_RECORD_COLUMNS, zip(*rows)))


def _record_row(record: Record) -> tuple:
    get_field = record.fields.get
    return (
        int(get_field("page-id")) if get_field("page-id") else None,
        get_field("warc-target-uri"),
        get_field("warc-type"),
        get_field("warc-record-id"),
        get_field("warc-refers-to"),
        get_field("warc-payload-digest"),
        get_field("warc-date"),
        record.http_header or None,
        record.payload if get_field("warc-type") == "response" else None,
    )
