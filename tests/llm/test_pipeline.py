"""Tests that each corpus pipeline stage applies its filter and retains clean documents."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from storekpi.llm.queries import read_table
from storekpi.sources.folders import materialize
from tests.llm.support import COLLIDING_COLUMNS, generate_text
from tests.support.comparison import rows_of

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# A synthetic benchmark item.
BENCHMARK_TEXT = generate_text(30, 1000)


def write_corpus(data_dir, texts: list[tuple]) -> str:
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": "web"}
        for doc_id, text in texts
    ]
    for row in rows[1::7]:
        row.update(lang=None, source=None)
    documents = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    for name in ["kept", "language", *COLLIDING_COLUMNS]:
        documents = documents.append_column(name, documents["doc_id"])
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_exactly_the_expected_rows(spark, tmp_path):
    clean_rows = [(n, generate_text(100, n)) for n in range(40)] + [
        (40, generate_text(50_000, 40))
    ]
    # Deliberately invalid rows, keyed by the stage that should drop them.
    expected_drops = {
        "language_id": [(50, None), (51, ""), (52, "Это совсем другой язык. " * 30)],
        "quality_rules": [
            (53, generate_text(10, 53)),
            (54, generate_text(100, 54).replace(" ", "### ")),
        ],
        "near_duplicates": [
            (55, generate_text(100, 3)),
            (56, generate_text(95, 4)),
            (None, generate_text(100, 57)),
        ],
        "decontamination": [
            (
                58,
                f"{generate_text(60, 58)} {BENCHMARK_TEXT[90:]} {generate_text(9, 59)} {BENCHMARK_TEXT[:89]}",
            )
        ],
    }
    data_dir = write_corpus(
        tmp_path, [*clean_rows, clean_rows[0], *sum(expected_drops.values(), [])]
    )

    docs_df = read_table(spark, data_dir, "documents")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        rows_before = set(rows_of(docs_df.select("doc_id", "text")))
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert rows_before - set(rows_of(docs_df.select("doc_id", "text"))) == set(
            expected_drops[name]
        )
        assert docs_df.columns == DOCUMENT_SCHEMA.names
    assert sorted(rows_of(docs_df.select("doc_id", "text", "lang"))) == [
        (*row, "en") for row in clean_rows
    ]

    token_counts = (
        pack(spark, docs_df, data_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    fully_packed_ids = [
        doc_id
        for doc_id, doc_tokens, packed_tokens in token_counts
        if doc_tokens == packed_tokens
    ]
    assert sorted(fully_packed_ids) == list(range(41))


def test_empty_input_returns_no_pieces(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
