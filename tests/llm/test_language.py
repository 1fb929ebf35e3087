"""Tests for language identification: held-out accuracy and each signal. URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit

from storekpi.llm.language import declared_language, extract_host, identify_languages
from storekpi.llm.language_model import TextModel
from storekpi.llm.queries import corpus_languages, read_table
from tests.llm.support import assert_extra_columns_preserved, table
from tests.support.comparison import assert_same_rows, rows_of

SCHEMA = "doc_id bigint, text string, site string, said string"

# Two synthetic languages that share one word.
KAKA = "kaka kiki koko"
LULU = "lulu lele lala"
EITHER = "hotel"


@pytest.fixture(scope="module")
def model(spark) -> TextModel:
    rows = [
        ("ka", f"{KAKA} {EITHER}"),
        ("lu", f"{LULU} {EITHER}"),
        (None, "x"),
        ("zz", None),
    ]
    return TextModel.fit(table(spark, rows, "lang string, text string"))


def run_language_identification(spark, model, rows, **kwargs):
    docs_df = table(spark, rows, SCHEMA).withColumn("kept", lit("old"))
    return identify_languages(docs_df, model, col("site"), col("said"), **kwargs)


def test_each_signal_resolves_ambiguous_text(spark, model):
    rows = [(0, KAKA, "a.example.test", "ka")] * 30 + [
        (0, LULU, "b.example.test", "lu")
    ] * 12
    rows += [(0, LULU, "www.other.test", None)] * 12
    rows += [(0, LULU, f"site{n}.co.zz", None) for n in range(12)]
    cases = {
        1: (EITHER, "a.example.test", None, "ka"),
        2: (EITHER, "b.example.test", None, "lu"),
        3: (EITHER, "new.example.test", None, "ka"),
        4: (EITHER, "new.other.test", None, "lu"),
        5: (EITHER, "unseen.co.zz", None, "lu"),
        6: (EITHER, "unseen2.co.zz", "ka", "ka"),
        7: (KAKA, "b.example.test", "lu", "ka"),
    }
    rows += [(doc_id, *case[:3]) for doc_id, case in cases.items()]
    predictions_df = (
        run_language_identification(spark, model, rows)
        .where("doc_id > 0")
        .select("doc_id", "language")
    )
    assert dict(rows_of(predictions_df)) == {
        doc_id: case[3] for doc_id, case in cases.items()
    }


def test_prior_uses_leave_one_out_hierarchical_smoothing(spark, model):
    rows = [(0, f"{KAKA} " * 9, "a.example.test", None)] * 3 + [
        (1, EITHER, "a.example.test", None)
    ]
    prior = np.full(3, 1 / 3)
    for _ in ("corpus", "suffix", "domain", "host"):
        prior = ([3, 0, 0] + 5 * prior) / 8
    [(confidence,)] = rows_of(
        run_language_identification(spark, model, rows)
        .where("doc_id = 1")
        .select("confidence")
    )
    assert confidence == pytest.approx(prior[0] / (prior[0] + prior[1]), abs=1e-4)


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None, None, "ka"), (2, "", "", ""), (3, "12 + 3 = 15", "a.test", "ka")]
    rows += [
        (4, "Совсем другой язык", "a.test", "ru"),
        (5, f"{KAKA} " * 200_000, None, None),
    ]
    rows += [(None, LULU.upper(), "..", None)] * 2
    predictions_df = run_language_identification(spark, model, rows, wanted=["ka"])
    assert_same_rows(
        rows_of(
            predictions_df.selectExpr(
                "doc_id", "language", "round(confidence, 3)", "kept"
            )
        ),
        [(1, "und", 0.0, False), (2, "und", 0.0, False), (3, "und", 0.0, False)]
        + [
            (4, "und", 1.0, False),
            (5, "ka", 1.0, True),
            *[(None, "lu", 1.0, False)] * 2,
        ],
    )
    assert_extra_columns_preserved(predictions_df)


def test_tie_resolves_to_first_language_and_is_not_kept(spark, model):
    predictions_df = run_language_identification(
        spark, model, [(1, EITHER, None, None)]
    )
    assert rows_of(predictions_df.select("language", "kept")) == [("ka", False)]


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert run_language_identification(spark, model, []).isEmpty()
    empty_model = TextModel.fit(table(spark, [], "lang string, text string"))
    predictions_df = run_language_identification(
        spark, empty_model, [(1, KAKA, None, None)]
    )
    assert rows_of(predictions_df.select("language", "kept")) == [("und", False)]


def test_extracts_host_from_url_and_declared_language_from_html(spark):
    rows = [
        (
            "HTTPS://me@WWW.Example.test:8080/a?b=//c",
            "<!doctype html><HTML class=a LANG='pt-BR'>",
        ),
        ("//example.test./", '<html xml:lang="de"><p lang="fr">'),
        ("not an address", '<html data-lang="en"><p lang="fr">'),
    ]
    pages_df = table(spark, rows, "url string, html string")
    signals_df = pages_df.select(
        extract_host(col("url")), declared_language(col("html"))
    )
    assert rows_of(signals_df) == [
        ("www.example.test", "pt"),
        ("example.test", "de"),
        ("", ""),
    ]


def test_accuracy_on_held_out_documents(spark, supplied):
    docs_df = read_table(spark, supplied, "documents")
    is_held_out = crc32("text") % 2 == 0
    model = TextModel.fit(docs_df.where(~is_held_out), rows_per_language=40)
    predictions_df = identify_languages(
        docs_df.where(is_held_out), model, col("source")
    )
    assert (
        predictions_df.selectExpr("avg(int(kept AND language = lang))").first()[0]
        > 0.99
    )


def test_identifies_language_of_every_document_and_page(spark, supplied):
    predictions_df = corpus_languages(spark, supplied)
    docs_df = read_table(spark, supplied, "documents").select(
        "doc_id", lit(None), "lang"
    )
    pages_df = read_table(spark, supplied, "pages")
    pages_df = pages_df.select(lit(None), "page_id", declared_language(col("html")))
    expected = rows_of(docs_df) + rows_of(pages_df)
    assert_same_rows(
        rows_of(predictions_df.select("doc_id", "page_id", "language")), expected
    )
