"""Extract the main text of web pages with a recurrent block labeller.

A bidirectional LSTM reads the feature vectors of a page's leaf blocks, so each block is classified
using all preceding and following blocks (Leonhardt, Anand and Khosla, "Boilerplate removal using a neural
sequence labeling model", 2020). It is fitted on a bounded sample and applied in one pass without
a shuffle.

Labels come from a page's ground-truth main text if available, and are otherwise inferred from its markup.
Data augmentation inserts synthetic blocks and masks markup features at random, so the network generalizes
to layouts missing from the sample and learns to rely on context when the markup is unreliable.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import map_batches, map_values, sizes_to_offsets
from tillcast.llm.documents import sanitize_text
from tillcast.llm.html_blocks import (
    N_FEATURES,
    PATH_BUCKETS,
    LayoutFeatures,
    vectorize_blocks,
    parse_leaf_blocks,
    compute_layout_features,
)
from tillcast.llm.lstm import BiLstm

_FEATURE_INDEX = LayoutFeatures(*range(len(LayoutFeatures._fields)))
_PATH_SLICE = slice(len(_FEATURE_INDEX), len(_FEATURE_INDEX) + PATH_BUCKETS)
_WORDS_SLICE = slice(_PATH_SLICE.stop, N_FEATURES)
_LABEL_INDEX = N_FEATURES
_LINK_DENSITY_THRESHOLD = 0.8


@dataclass(frozen=True)
class LabellerSettings:
    """Sampling settings and hyperparameters for training the block labeller.

    Attributes:
        sample_pages: Maximum number of training pages, sampled by a hash of their id.
        sample_blocks: Maximum number of consecutive blocks sampled per page. Extraction always reads whole pages.
    """

    sample_pages: int = 600
    sample_blocks: int = 200
    hidden_units: int = 16
    steps: int = 300
    batch_pages: int = 16
    batch_blocks: int = 40
    learning_rate: float = 0.03
    seed: int = 0


def train_block_labeller(
    pages: DataFrame,
    known_text: str | None = None,
    settings: LabellerSettings = LabellerSettings(),
) -> BiLstm:
    """Fit the labeller on a sample of ``pages``, which must have ``page_id`` and ``html`` columns.

    Args:
        known_text: Name of a nullable column with the ground-truth main text, with blocks separated by blank lines.
    """
    ground_truth = F.col(known_text) if known_text else F.lit(None).cast("string")
    is_sampled = (
        F.pmod(F.xxhash64("page_id"), F.lit(max(pages.count(), 1)))
        < settings.sample_pages
    )
    sample = pages.filter(is_sampled).select(
        sanitize_text("html"),
        ground_truth.alias("truth"),
        F.xxhash64("html").alias("draw"),
    )

    def build_examples(batches):
        for batch in batches:
            examples = [
                _build_training_example(**page, n_blocks=settings.sample_blocks)
                for page in batch.to_pylist()
            ]
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "example": [rows.tobytes() for rows in examples],
                }
            )

    rows = (
        map_batches(sample, "html", "draw long, example binary", build_examples)
        .orderBy("draw")
        .take(settings.sample_pages)
    )
    examples = [
        np.frombuffer(row.example, np.float32).reshape(-1, N_FEATURES + 1)
        for row in rows
        if row.example
    ]
    rng = np.random.default_rng(settings.seed)
    model = BiLstm(N_FEATURES, settings.hidden_units, rng)
    if examples:
        model.fit(
            _sample_batches(examples, settings, rng),
            np.linspace(settings.learning_rate, 0, settings.steps),
        )
    return model


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_chars`` (in code points) for each row of ``pages``.

    The text consists of the blocks labelled as content, in page order and separated by blank lines, with
    character references decoded and whitespace collapsed to single spaces. It is empty for null or empty
    ``html``. Duplicate rows produce identical texts, other columns are ignored, and empty input returns no rows.
    """

    def extract_batch(batch):
        parsed = [parse_leaf_blocks(html) for html in batch.to_pylist()]
        vectors = [
            vectorize_blocks(blocks, compute_layout_features(blocks, elements))
            for blocks, elements in parsed
        ]
        lengths = [len(rows) for rows in vectors]
        is_content = np.split(
            labeller.predict(np.concatenate(vectors), lengths) > 0.5,
            sizes_to_offsets(lengths)[1:-1],
        )
        labelled_pages = (
            zip(blocks, flags.tolist())
            for (blocks, _), flags in zip(parsed, is_content)
        )
        return [
            pa.array(
                [
                    "\n\n".join(block.text for block, keep in page if keep)
                    for page in labelled_pages
                ],
                pa.string(),
            )
        ]

    texts = map_values(
        pages.select("page_id", "url", sanitize_text("html")),
        "html",
        "text string",
        extract_batch,
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _build_training_example(
    html: str, truth: str | None, draw: int, n_blocks: int
) -> np.ndarray:
    """Return feature vectors for a window of consecutive blocks in a page, with the label as the last column."""
    blocks, elements = parse_leaf_blocks(html)
    vectors = vectorize_blocks(blocks, compute_layout_features(blocks, elements))
    content_texts = set((truth or "").split("\n\n"))
    labels = (
        _infer_weak_labels(vectors)
        if truth is None
        else [block.text in content_texts for block in blocks]
    )
    start = draw % max(len(blocks) - n_blocks + 1, 1)
    return np.column_stack([vectors, labels]).astype(np.float32)[
        start : start + n_blocks
    ]


def _infer_weak_labels(vectors: np.ndarray) -> np.ndarray:
    """Label as content the headline and any body blocks that are neither marked up as boilerplate nor mostly links."""
    layout = LayoutFeatures(*vectors[:, : len(_FEATURE_INDEX)].T)
    in_body = layout.in_body > 0
    in_header = layout.header > 0
    is_title = layout.title > 0
    is_prose = in_body & ~in_header & (layout.linked < _LINK_DENSITY_THRESHOLD)
    is_headline = is_title & (
        in_body
        | (layout.linked < _LINK_DENSITY_THRESHOLD)
        & (~in_header | (layout.content > 0))
    )
    return (layout.aside == 0) & (is_prose | is_headline)


def _sample_batches(
    examples: list[np.ndarray], settings: LabellerSettings, rng: np.random.Generator
) -> Iterator:
    all_blocks = np.concatenate(examples)
    while True:
        pages = []
        for index in rng.integers(len(examples), size=settings.batch_pages):
            page = examples[index]
            start = rng.integers(max(len(page) - settings.batch_blocks, 0) + 1)
            pages.append(
                _augment_page(
                    page[start : start + settings.batch_blocks], all_blocks, rng
                )
            )
        rows = np.concatenate(pages)
        yield rows[:, :_LABEL_INDEX], [len(page) for page in pages], rows[
            :, _LABEL_INDEX
        ]


def _augment_page(
    page: np.ndarray, all_blocks: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Copy a page and randomly insert runs of synthetic blocks, mask markup, and permute path and word features."""
    insert_blocks, permute_paths, permute_words, mask_markup, mask_in_body = rng.random(
        5
    ) < (0.7, 0.5, 0.3, 0.4, 0.1)
    page = page.copy()
    if mask_markup:
        page[:, _FEATURE_INDEX.page_has_article] = 0
        page[:, _FEATURE_INDEX.content] = (
            rng.integers(2) * page[:, _FEATURE_INDEX.content] + rng.integers(2) > 0
        )
    if insert_blocks:
        run_lengths = rng.integers(1, 5, size=4)
        new_blocks = all_blocks[rng.integers(len(all_blocks), size=run_lengths.sum())]
        markup_columns = [
            _FEATURE_INDEX.aside,
            _FEATURE_INDEX.header,
            _FEATURE_INDEX.content,
            _FEATURE_INDEX.in_body,
            _FEATURE_INDEX.linked,
        ]
        new_blocks[:, markup_columns] = np.repeat(
            rng.random((4, 5)) < (0.3, 0.15, 0.5, 0.65, 0.2), run_lengths, axis=0
        )
        new_blocks[:, _FEATURE_INDEX.linked] += (
            (new_blocks[:, _FEATURE_INDEX.linked] == 0)
            * rng.random(len(new_blocks)) ** 4
            * 0.7
        )
        tag_type = rng.choice(5, len(new_blocks), p=(0.15, 0.15, 0.3, 0.2, 0.2))
        tag_columns = [
            _FEATURE_INDEX.title,
            _FEATURE_INDEX.heading,
            _FEATURE_INDEX.paragraph,
            _FEATURE_INDEX.item,
        ]
        new_blocks[:, tag_columns] = np.column_stack(
            [tag_type == 0, tag_type <= 1, tag_type == 2, tag_type == 3]
        )
        new_blocks[:, _FEATURE_INDEX.page_has_article] = page[
            0, _FEATURE_INDEX.page_has_article
        ]
        new_blocks[:, _LABEL_INDEX] = _infer_weak_labels(new_blocks)
        page = np.insert(
            page,
            np.repeat(rng.integers(len(page) + 1, size=4), run_lengths),
            new_blocks,
            axis=0,
        )
    elif mask_in_body:
        page[:, _FEATURE_INDEX.in_body] = 0
    for should_permute, columns in (
        (permute_paths, _PATH_SLICE),
        (permute_words, _WORDS_SLICE),
    ):
        if should_permute:
            page[:, columns] = page[:, columns][
                :, rng.permutation(columns.stop - columns.start)
            ]
    return page
