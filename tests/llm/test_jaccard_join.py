"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from storekpi.llm.jaccard_join import JaccardJoin, hash_shingles
from storekpi.llm.lsh_forest import LshForest
from storekpi.llm.queries import similar_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    brute_force_jaccard_pairs,
    generate_text,
    table,
)
from tests.support.comparison import rows_of
from tests.support.tables import read_rows


def brute_force_classes(texts: dict) -> list[tuple]:
    edges = brute_force_jaccard_pairs(texts)
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return sorted(
        (doc_id, min(components[doc_id]), degrees[doc_id]) for doc_id in texts
    )


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> dict:
    """Build a corpus with a dense cluster, a long chain of near-duplicates, many exact duplicates
    of one text, pairs at the similarity threshold, and edge cases.
    """
    rng = Random(0)
    chain_words = generate_text(400, 2).split()
    threshold_words = generate_text(104, 3).split()
    corpus = [
        apply_random_edits(generate_text(120, 1), rng.randrange(4), rng)
        for _ in range(150)
    ]
    corpus += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    corpus += [" ".join(threshold_words[:length]) for length in (104, 84, 67)]
    corpus += [generate_text(30, 4)] * 130 + [
        generate_text(50, seed) for seed in range(10, 60)
    ]
    corpus += [
        *EDGE_CASE_TEXTS * 2,
        "Two  Words",
        "two\nwords",
        "two words too",
        "la " * 9,
        "la " * 90,
    ]
    corpus += [
        generate_text(100_000, 5),
        apply_random_edits(generate_text(100_000, 5), 500, rng),
    ]
    rng.shuffle(corpus)
    return dict(enumerate(corpus, -20))


@pytest.mark.parametrize(
    "session, block_shingles", [("spark", 1 << 19), ("spark_without_broadcast", 8000)]
)
def test_pairs_and_classes_match_brute_force(request, texts, session, block_shingles):
    docs_df = table(request.getfixturevalue(session), texts.items())
    join = JaccardJoin(docs_df, block_shingles=block_shingles)
    assert sorted(rows_of(join.classes())) == brute_force_classes(texts)

    representative_by_id = dict(rows_of(join.members()))
    expected = brute_force_jaccard_pairs(
        {doc_id: texts[doc_id] for doc_id in set(representative_by_id.values())}
    )
    assert sorted(rows_of(join.pairs())) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert 0.8 in expected.values() and representative_by_id.keys() == texts.keys()


def test_deduplicates_to_one_row_per_class_and_preserves_columns(spark):
    text = generate_text(100, 0)
    rows = [
        (3, text),
        (3, text),
        (5, f"{text} more"),
        (None, generate_text(40, 1)),
        (6, None),
        (7, None),
    ]
    rows += [(8, "one version"), (8, "another version")]
    deduplicated_df = JaccardJoin(table(spark, rows)).survivors()
    assert sorted(rows_of(deduplicated_df.select("doc_id"))) == [(3,), (6,), (7,), (8,)]
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_classes(spark):
    assert JaccardJoin(table(spark, [])).classes().isEmpty()


def test_lsh_prefix_depth_adapts_to_corpus_similarity(spark):
    forest = LshForest(recall=0.9999)

    def get_prefix_depth(truncated_length: int) -> int:
        corpus = [
            generate_text(num_words, seed)
            for seed in range(1500)
            for num_words in (204, truncated_length)
        ]
        return JaccardJoin(table(spark, enumerate(corpus)), forest).depth

    assert (
        forest.root_depth
        <= get_prefix_depth(164)
        < get_prefix_depth(203)
        <= forest.leaf_depth
    )


def test_root_collision_rate_matches_theoretical_probability():
    forest = LshForest()
    paired_texts = pa.array(
        [
            generate_text(num_words, seed)
            for seed in range(400)
            for num_words in (104, 84)
        ]
    )
    roots = (
        forest.labels(hash_shingles(paired_texts, 5)).values.reshape(
            -1, 2, forest.trees
        )
        >> 16
    )
    assert np.mean(roots[:, 0] == roots[:, 1]) == pytest.approx(
        0.8**forest.root_depth, abs=0.02
    )


def test_rejects_forest_with_too_few_trees_for_target_recall():
    with pytest.raises(ValueError, match="more trees"):
        LshForest(threshold=0.2, trees=8)


def test_supplied_documents_match_brute_force(spark, supplied):
    texts = {row["doc_id"]: row["text"] for row in read_rows(supplied, "documents")}
    assert sorted(rows_of(similar_documents(spark, supplied))) == brute_force_classes(
        texts
    )
