"""Tests for HTML block splitting, the BiLSTM labeller, and its accuracy on held-out pages."""

import re
from html import unescape
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from storekpi.llm.bilstm import BiLstm
from storekpi.llm.html_blocks import split_blocks
from storekpi.llm.html_extraction import (
    vectorize_blocks,
    extract_main_text,
    fit_labeller,
)
from storekpi.llm.page_layouts import generate_random_page
from storekpi.llm.queries import page_main_texts, read_table
from storekpi.llm.ragged import Ragged
from tests.llm.support import assert_extra_columns_preserved, generate_text, table
from tests.support.comparison import assert_same_rows, rows_of
from tests.support.tables import read_rows

PAGE_SCHEMA = "page_id bigint, html string"

# Synthetic templates held out from training. A and B mark article text, X marks boilerplate.
TEMPLATES = [
    "<body class=has-sidebar><header><h1>X</h1></header><div id=cookieNotice>X</div><main><p>A"
    "<div class='ad-slot'>X</div><ul><li>B</ul></main><aside><p>X</aside><form><p>X</form>",
    "<div class=menu><a href=/>X</a></div><div class='wrap'><div class='post-body'><h2>A</h2>"
    "<table><tr><td>B</table></div><section id=comments><article><p>X<p>X</article></section>",
    "<form><nav>X</nav><main><article><header><h1>A</h1></header><p>B<span class=sponsored>X</span>"
    "</p><p hidden>X</p><footer>X</footer></article></main></form>",
    "<div><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></div><div><p>A</p><p>B</p></div>",
    "<div><p>X</p></div><article><p>A</p><p>B</p></article><div><p>X</p></div>",
]


@pytest.fixture(scope="module")
def labeller(spark, supplied) -> BiLstm:
    return fit_labeller(read_table(spark, supplied, "pages").where("page_id < 50"))


def extract_article_text(html: str) -> str:
    article = html.partition("<article>")[2].partition("</article>")[0]
    return " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a<b>b</b> c<br>d\n e<p>f &lt;i&gt; &amp;amp; &#233;",
            ["ab c d e", "f <i> &amp; é"],
        ),
        ("<title>t</title><SCRIPT>'</p>'</script >a<!-- <p> -->b<style>p{}", ["ab"]),
        (
            "<div title='a>b' x=\"<p>\">1 < 2</span></div></div>c<svg/>d<p",
            ["1 < 2", "c", "d"],
        ),
        ("<!DOCTYPE html><?xml?> <p> </p><!-- open", []),
    ],
)
def test_malformed_html_is_split_into_clean_blocks(html, texts):
    assert [block.text for block in split_blocks(html)] == texts


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<!--", "<script ", "<div>x", "</p>", "<a x= "]
)
def test_pathological_html_is_parsed_in_linear_time(piece):
    assert len(split_blocks(piece * 100_000)) in (0, 100_000)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        *[10 * weights.astype(float) for weights in BiLstm.initial(3, 2, rng)]
    )
    sequences = Ragged.of_lengths(rng.normal(size=(8, 3)), [2, 0, 5, 1])
    labels = rng.integers(2, size=8)

    def compute_loss() -> float:
        logits = model.logits(sequences)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradients in zip(model, model.gradient(sequences, labels)):
        for index in np.ndindex(weights.shape):
            loss_before = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )


def test_labels_use_bidirectional_context_from_the_same_page_only(labeller):
    plain_div = f"<div><p>{generate_text(30, 0)}</p></div>"
    article = f"<article><p>{generate_text(30, 1)}</article>"
    pages = [
        split_blocks(html)
        for html in (plain_div, plain_div + article, article + plain_div)
    ]
    logits = labeller.logits(vectorize_blocks(pages))
    assert (logits > 0).tolist() == [True, False, True, True, False]
    unbatched_logits = np.concatenate(
        [labeller.logits(vectorize_blocks([page])) for page in pages]
    )
    assert logits == pytest.approx(unbatched_logits, abs=1e-4)


def test_accuracy_on_held_out_layouts(labeller):
    rng = Random(1)
    paragraphs = [generate_text(length, length) for length in range(3, 80)]
    pages = [generate_random_page(paragraphs, rng) for _ in range(500)]
    predictions = labeller.logits(vectorize_blocks([page.blocks for page in pages])) > 0
    assert (
        np.mean(predictions == np.concatenate([page.is_main for page in pages])) > 0.98
    )


def test_handles_unseen_templates_and_edge_case_rows(spark, labeller):
    texts = {
        "A": generate_text(12, 1),
        "B": generate_text(40, 2),
        "X": generate_text(25, 3),
    }
    rows = [
        (1, re.sub("[ABX]", lambda match: texts[match[0]], html)) for html in TEMPLATES
    ]
    expected = [(1, f"{texts['A']} {texts['B']}")] * len(rows)
    paragraphs = [generate_text(20, seed) for seed in range(8000)]
    rows += [
        (2, f"<nav>x</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>y")
    ]
    rows += [
        (None, None),
        (None, None),
        (3, ""),
        (4, "<nav><a>Home</a></nav>"),
        (5, texts["B"]),
    ]
    expected += [
        (2, " ".join(paragraphs)),
        (None, ""),
        (None, ""),
        (3, ""),
        (4, ""),
        (5, texts["B"]),
    ]

    extracted_df = extract_main_text(
        table(spark, rows, PAGE_SCHEMA).withColumn("text", lit(0)), labeller
    )
    assert_same_rows(rows_of(extracted_df.select("page_id", "text")), expected)
    assert_extra_columns_preserved(extracted_df)


def test_fitting_on_empty_input_returns_usable_labeller(spark):
    empty_df = table(spark, [], PAGE_SCHEMA)
    labeller = fit_labeller(empty_df)
    assert extract_main_text(empty_df, labeller).isEmpty()
    pages_df = table(
        spark, [(1, "<nav>Home</nav><article><p>The story.</article>")], PAGE_SCHEMA
    )
    assert extract_main_text(pages_df, labeller).first().text == "The story."


def test_extracts_articles_from_supplied_pages_including_held_out(
    spark, supplied, labeller
):
    articles = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_rows(supplied, "pages")
    }
    extracted_df = extract_main_text(read_table(spark, supplied, "pages"), labeller)
    assert dict(rows_of(extracted_df.select("page_id", "text"))) == articles
    actual = rows_of(
        page_main_texts(spark, supplied).select("page_id", "text", "n_chars")
    )
    assert sorted(actual) == [
        (page_id, text, len(text)) for page_id, text in articles.items()
    ]
