"""Extract the main text of web pages, removing boilerplate with a recurrent block labeller.

A page is represented as a sequence of leaf blocks. Each block is vectorized from its tag path and
hashed words, and a bidirectional LSTM labels it using the whole page as context. The design
follows Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling
Model", 2020.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from storekpi.llm.bilstm import BiLstm
from storekpi.llm.frames import PassthroughColumns, unit_hash
from storekpi.llm.html_blocks import PATH_BITS, Block, split_blocks
from storekpi.llm.page_layouts import (
    LabelledPage,
    label_by_markup,
    generate_random_page,
)
from storekpi.llm.ragged import Ragged, hash_words, is_space
from storekpi.llm.tasks import Columns, map_texts

_WORD_BUCKETS = 32

# Hashed tags and classes can collide, so they are weighted below the boilerplate and content flags.
_HASHED_PATH_WEIGHT = 0.3
_ROLE_WEIGHT = 2.0

_HIDDEN_UNITS = 16
_RANDOM_LAYOUTS = 2048
_PAGES_PER_STEP = 24
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 0.1


def fit_labeller(
    pages: DataFrame,
    sample_pages: int = 256,
    sample_page_bytes: int = 1 << 17,
    seed: int = 0,
) -> BiLstm:
    """Train on up to `sample_pages` distinct `html` values of at most `sample_page_bytes` each.

    Sampling is hash-based, so the model does not depend on partitioning. If no sampled page has
    article markup, the model is trained on synthetic pages only.
    """
    sample = (
        pages.select("html")
        .where(octet_length("html") <= sample_page_bytes)
        .where(unit_hash("html") < 2 * sample_pages / max(pages.count(), 1))
        .distinct()
        .orderBy(xxhash64("html"))
        .limit(sample_pages)
    )
    labelled = [page for (html,) in sample.collect() if (page := label_by_markup(html))]
    paragraphs = [block.text for page in labelled for block in compress(*page)] or [
        "Some text."
    ]
    rng = Random(seed)
    synthetic = [generate_random_page(paragraphs, rng) for _ in range(_RANDOM_LAYOUTS)]
    return train_labeller(labelled + synthetic, seed=seed)


def train_labeller(
    pages: Sequence[LabelledPage], steps: int = 400, seed: int = 0
) -> BiLstm:
    """Train on labelled pages, decaying the learning rate linearly to 0 over `steps`."""
    rng = np.random.default_rng(seed)
    vectors = vectorize_blocks([page.blocks for page in pages])
    sequences = vectors.rows()

    def sample_batches() -> Iterator[tuple[Ragged, np.ndarray]]:
        while True:
            indexes = rng.integers(len(pages), size=_PAGES_PER_STEP)
            labels = np.concatenate(
                [pages[index].is_main for index in indexes], dtype=np.float32
            )
            yield Ragged.of_rows([sequences[index] for index in indexes]), labels

    learning_rates = np.linspace(_LEARNING_RATE, 0, steps, endpoint=False).tolist()
    model = BiLstm.initial(vectors.values.shape[1], _HIDDEN_UNITS, rng)
    return model.trained(sample_batches(), learning_rates, _WEIGHT_DECAY)


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the `keep` columns (default: all) with the main `text` of each full `html` page.

    Blocks labelled as main content are joined with spaces in document order. `n_blocks` counts
    all blocks and `n_main_blocks` the main content blocks. Pages that are null, empty or have no
    main content produce empty text. Rows are processed independently, including duplicates. Input
    columns that share a name with an output column are replaced. Empty input gives an empty result.
    """
    passthrough = PassthroughColumns(pages, keep, ["text", "n_blocks", "n_main_blocks"])
    extracted = map_texts(
        pages.select(*passthrough.hide(), col("html").alias("text")),
        partial(_extract_text_batch, labeller),
        "text string, n_blocks bigint, n_main_blocks bigint",
    )
    return extracted.select(*passthrough.restore(), "text", "n_blocks", "n_main_blocks")


def vectorize_blocks(pages: Sequence[Sequence[Block]]) -> Ragged:
    """Build a feature vector per block: tag path, hashed word frequencies, link density, length."""
    blocks = list(chain.from_iterable(pages))
    texts, link_densities, paths, *roles = (
        zip(*blocks) if blocks else [()] * len(Block._fields)
    )
    packed = b"".join([path.to_bytes(PATH_BITS // 8) for path in paths])
    path_bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, PATH_BITS)

    data = Ragged.of_texts(pa.array(texts, pa.large_string()))
    words = hash_words(data, ~is_space(data.values))
    bins = words.owners * _WORD_BUCKETS + (words.values % _WORD_BUCKETS).astype(
        np.int64
    )
    counts = np.bincount(bins, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )

    scalars = [
        *(_ROLE_WEIGHT * np.array(roles)),
        link_densities,
        np.log1p(words.lengths) / 4,
    ]
    features = [
        np.float32(_HASHED_PATH_WEIGHT) * path_bits,
        counts / words.lengths[:, None],
        np.column_stack([*scalars, np.ones(len(blocks))]),
    ]
    return Ragged.of_lengths(
        np.hstack(features, dtype=np.float32), [len(page) for page in pages]
    )


def _extract_text_batch(labeller: BiLstm, htmls: pa.Array) -> Columns:
    pages = [split_blocks(html or "") for html in htmls.to_pylist()]
    vectors = vectorize_blocks(pages)
    is_main = Ragged(labeller.logits(vectors) > 0, vectors.offsets)
    return {
        "text": [
            " ".join([block.text for block in compress(page, mask.tolist())])
            for page, mask in zip(pages, is_main.rows())
        ],
        "n_blocks": vectors.lengths,
        "n_main_blocks": is_main.sums(is_main.values),
    }
