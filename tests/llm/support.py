"""Small corpora and brute-force reference implementations. All texts are synthetic test data."""

import re
from functools import cache
from itertools import combinations
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from storekpi.definitions import definition_sql
from storekpi.llm.encoding import tokenizer_file
from storekpi.sources.literals import create_literal_table
from tests.support.comparison import assert_same_rows, rows_of

BYTE_BPE = tokenizer_file("byte_bpe_50k.json")
WORD_BPE = tokenizer_file("word_bpe_49k.json")

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = "cell first group label position salt serial size task tie version vote a.`b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "東京 🌶 é é   a b\r\n",
    "it's <|endoftext|> 1,000.5",
]


def generate_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate random words. Texts from different seeds share almost no n-grams."""
    rng = Random(seed)
    digits = " ".join(str(10_000 + rng.randrange(vocabulary)) for _ in range(num_words))
    return digits.translate(str.maketrans("0123456789", "etaoinshrd"))


def table(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, adding a map column and COLLIDING_COLUMNS."""
    df = (
        create_literal_table(spark, rows, schema)
        .coalesce(3)
        .withColumn("notes", expr("map(1, 2)"))
    )
    return df.select(
        "*", *[lit(f"my {name}").alias(name) for name in COLLIDING_COLUMNS]
    )


def assert_extra_columns_preserved(df: DataFrame) -> None:
    first_row = df.first().asDict()
    assert [first_row[name] for name in COLLIDING_COLUMNS] == [
        f"my {name}" for name in COLLIDING_COLUMNS
    ]


def assert_matches_sql(
    df: DataFrame, query_name: str, data_dir: str, source_table: str
) -> None:
    """Assert that df matches the named SQL query over one source table, on the query's columns."""
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(Path(data_dir, f"{source_table}.parquet"))
        ).create_view(source_table)
        expected = connection.sql(definition_sql(query_name))
        assert_same_rows(rows_of(df.select(expected.columns)), expected.fetchall())


def token_ids(file: str, text: str | None) -> list[int]:
    """Return reference token IDs by encoding the full text directly with the tokenizer."""
    return _load_tokenizer(file).encode(text or "", add_special_tokens=False).ids


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_jaccard_pairs(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[tuple, float]:
    """Return the Jaccard similarity of every ID pair at or above the threshold."""
    shingles_by_id = {}
    for doc_id, text in sorted(texts.items()):
        if words := split_words(text and text.lower()):
            shingles_by_id[doc_id] = {
                tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
            }
    similarities = {}
    for (left_id, left), (right_id, right) in combinations(shingles_by_id.items(), 2):
        sizes = len(left), len(right)
        if min(sizes) / max(sizes) >= threshold:
            intersection_size = len(left & right)
            if intersection_size / (sum(sizes) - intersection_size) >= threshold:
                similarities[left_id, right_id] = intersection_size / (
                    sum(sizes) - intersection_size
                )
    return similarities


@cache
def _load_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(file)
