"""Queries that run each operator with production settings on a full table from a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length

from storekpi.llm.chat import render_dialogue_perspectives
from storekpi.llm.decontamination import flag_contaminated
from storekpi.llm.encoding import tokenizer_file
from storekpi.llm.frames import text_or_empty
from storekpi.llm.html_extraction import extract_main_text, fit_labeller
from storekpi.llm.jaccard_join import JaccardJoin
from storekpi.llm.language import declared_language, extract_host, identify_languages
from storekpi.llm.language_model import TextModel
from storekpi.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from storekpi.llm.quality import evaluate_quality
from storekpi.llm.sharding import assign_shards
from storekpi.llm.token_store import TokenStore
from storekpi.llm.warc import read_records, resolve_revisits, write_archives
from storekpi.operators.totals import union_by_name
from storekpi.sources.folders import create_scratch_folder
from storekpi.sources.warehouse import table_path

_COLUMN_TYPES = {
    **dict.fromkeys(
        ["doc_id", "page_id", "item_id", "conv_id", "turn", "n_chars"], "bigint"
    ),
    **dict.fromkeys(["text", "lang", "source", "url", "html", "role"], "string"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at `<folder>/<name>.parquet`, which may be a file or a directory.

    Known columns are cast to their expected types, as writers may lose the type of an all-null
    column.
    """
    df = spark.read.parquet(table_path(folder, name))
    known_columns = _COLUMN_TYPES.keys() & df.columns
    return df.withColumns(
        {column: col(column).cast(_COLUMN_TYPES[column]) for column in known_columns}
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and match count at a 0.8 Jaccard threshold."""
    return JaccardJoin(read_table(spark, folder, "documents")).classes()


def stored_token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip the documents through a token store and return their offsets and checksums."""
    store = TokenStore.write(
        read_table(spark, folder, "documents"),
        create_scratch_folder(spark, "tokens"),
        tokenizer_file("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
    )
    return _with_checksum(store.documents())


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return the position of each piece."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` as in `packed_pieces`, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(
        docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    return assign_pieces_to_sequences(_with_checksum(pieces)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the documents to 16 shards balanced by byte size, co-locating identical texts."""
    text = text_or_empty("text")
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        text.alias("text"),
    )
    metadata_columns = ["doc_id", "size", "text_crc32"]
    return assign_shards(
        docs, col("text"), col("size"), 16, keep=metadata_columns
    ).selectExpr(
        *metadata_columns, "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify that item."""
    docs, benchmark = [
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    ]
    return flag_contaminated(docs, benchmark, keep=["doc_id"])


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document (`doc_id`) and each page's main text (`page_id`).

    Pages use their markup and URL as additional signals, and documents use their source. The
    documents' `lang` column is used only to train the text model on a bounded sample.
    """
    docs, pages = [read_table(spark, folder, name) for name in ("documents", "pages")]
    signal_columns = [
        extract_host(col("url")).alias("host"),
        declared_language(col("html")).alias("said"),
    ]
    articles = extract_main_text(
        pages.select("page_id", "html", *signal_columns),
        fit_labeller(pages),
        ["page_id", "host", "said"],
    )
    return identify_languages(
        union_by_name([docs.selectExpr("doc_id", "source AS host", "text"), articles]),
        TextModel.fit(docs),
        host=col("host"),
        declared=col("said"),
        keep=["doc_id", "page_id"],
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the pages through WARC files and return each page's record metadata."""
    archive_dir = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_dir)
    return resolve_revisits(
        read_records(spark, archive_dir).drop("payload", "http_header")
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing surrounding and embedded boilerplate."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, fit_labeller(pages), ["page_id", "url"]).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_main_blocks",
    )


def rotated_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with its training spans."""
    return render_dialogue_perspectives(read_table(spark, folder, "conversations"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and quality results, with thresholds by language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(
        read_table(spark, folder, "documents"), keep=["doc_id"]
    ).selectExpr(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules"
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
