"""Extract the main text of a web page with a linear-chain CRF over the page's leaf blocks.

Each block is scored from its ancestors and its text, and Viterbi finds the best labelling of the
whole page, so a short line is kept between two paragraphs but dropped from a menu. Extraction
requires no shuffle, and the model has only a few hundred parameters.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length, xxhash64

from viewmart.llm import crf
from viewmart.llm.batches import chunk_texts
from viewmart.llm.corpus import read_corpus
from viewmart.llm.page_blocks import Block, extract_leaf_blocks
from viewmart.llm.page_examples import generate_labelled_pages
from viewmart.llm.page_features import extract_block_features

MAX_TRAINING_PAGES = 1_500

_TRAINING_STEPS = 80
_WEIGHT_DECAY = 1.0


@dataclass(frozen=True)
class PageModel:
    """A CRF with feature weights for main text (tag 1) and tag transition scores."""

    weights: Mapping[str, float]
    transitions: np.ndarray

    def main_texts(self, htmls: Sequence[str]) -> list[str]:
        """Return each page's predicted main-text blocks, joined by spaces."""
        pages = [extract_leaf_blocks(html) for html in htmls]
        features = (
            names for blocks in pages for names in extract_block_features(blocks)
        )
        logits = [
            sum(self.weights.get(name, 0.0) for name in names) for names in features
        ]
        tags = iter(
            crf.viterbi(
                _scores(logits), _count_blocks(pages), self.transitions
            ).tolist()
        )
        return [
            " ".join(
                block.text
                for block, tag in zip(blocks, islice(tags, len(blocks)))
                if tag
            )
            for blocks in pages
        ]


def _scores(logits: Sequence[float]) -> np.ndarray:
    return np.column_stack([np.zeros(len(logits)), logits])


def _count_blocks(pages: Sequence[list[Block]]) -> np.ndarray:
    return np.array([len(blocks) for blocks in pages], int)


def fit_page_model(examples: Sequence[tuple[str, Sequence[str]]]) -> PageModel:
    """Fit a model to (HTML, main block texts) pairs by regularised maximum likelihood."""
    pages = [extract_leaf_blocks(html) for html, _ in examples]
    targets = [set(main) for _, main in examples]
    tags = np.array(
        [b.text in main for blocks, main in zip(pages, targets) for b in blocks], int
    )
    if not tags.any():
        raise ValueError("The examples have no main text to learn from.")
    features = [names for blocks in pages for names in extract_block_features(blocks)]
    feature_ids = {
        name: index for index, name in enumerate(sorted(set().union(*features)))
    }
    columns = np.array(
        [feature_ids[name] for names in features for name in sorted(names)]
    )
    rows = np.repeat(np.arange(len(features)), [len(names) for names in features])
    weights = {"features": np.zeros(len(feature_ids)), "transitions": np.zeros((2, 2))}

    def compute_gradient() -> crf.Weights:
        scores = _scores(np.bincount(rows, weights["features"][columns]))
        d_scores, d_transitions = crf.gradients(
            scores, _count_blocks(pages), weights["transitions"], tags
        )
        d_features = (
            np.bincount(columns, d_scores[:, 1][rows])
            + _WEIGHT_DECAY * weights["features"]
        )
        return {"features": d_features, "transitions": d_transitions}

    crf.optimise_adam(weights, compute_gradient, _TRAINING_STEPS, rate=0.3)
    return PageModel(
        dict(zip(feature_ids, weights["features"].tolist())), weights["transitions"]
    )


@cache
def built_in_page_model() -> PageModel:
    """Return the default model. The first call trains it on `page_examples` in a few seconds."""
    return fit_page_model(generate_labelled_pages(MAX_TRAINING_PAGES))


def train_page_model(
    labelled: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> PageModel:
    """Train a model on the columns `html` and `main_blocks` (an array of main block texts).

    At most `max_pages` rows, sampled by a hash of their HTML, are collected to the driver.
    Rows with a null in either column are ignored.
    """
    valid_pages = labelled.select("html", "main_blocks").dropna()
    return fit_page_model(valid_pages.orderBy(xxhash64("html")).take(max_pages))


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Add `text`, the main text of each page's full `html`, and `n_chars`, its code point count.

    The text is empty if the HTML is null, empty or has no article. Malformed markup is parsed on a
    best-effort basis, and blocks with tied scores are dropped. Rows are processed independently.
    New columns replace existing ones of the same name and all others are preserved. Empty input
    produces empty output.
    """
    model = model or built_in_page_model()

    @arrow_udf("string")
    def main_text_udf(htmls: pa.Array) -> pa.Array:
        texts = []
        for chunk in chunk_texts(htmls, 1 << 20):
            decoded = [
                (html or b"").decode("utf-8-sig", "replace")
                for html in htmls[chunk].to_pylist()
            ]
            texts += model.main_texts(decoded)
        return pa.array(texts, pa.string())

    with_text = pages.withColumn("text", main_text_udf(col("html").cast("binary")))
    return with_text.withColumn("n_chars", length("text").cast("long"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page, without menus, adverts, comments or markup."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")
