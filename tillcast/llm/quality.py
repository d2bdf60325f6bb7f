"""Quality filtering based on per-document text metrics and per-host boilerplate detection.

Words are delimited by ASCII whitespace and lines by line feeds. A line that appears in many
documents from the same host is treated as boilerplate and removed. A document is rejected if this
removes most of its words or leaves too few. Only line and word bigram hashes are shuffled, never
the text itself.
"""

from dataclasses import dataclass
from string import digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillcast.functions.arrays import let
from tillcast.functions.columns import alias_columns
from tillcast.llm.batches import (
    to_binary_array,
    factorize,
    flatten_bytes,
    map_values,
    sizes_to_offsets,
)
from tillcast.llm.documents import (
    ROW_COLUMN,
    nest_columns,
    document_id,
    unnest_columns,
    version,
    sanitize_text,
)
from tillcast.scaling.lookup import lookup
from tillcast.sources.workspace import materialize, spool

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3
# Line matching ignores case, ASCII punctuation and whitespace, and normalizes all digits to 0.
_DIGITS_TO_ZERO = bytes.maketrans(digits.encode(), b"0" * len(digits))
_PUNCTUATION = punctuation.encode()
_IGNORED_BYTES = _PUNCTUATION + b" \t\v\f\r"
_SKETCH_SIZE = 128
_PAIR_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LINE_KEY = ("host", "line_hash")
_LINE_STRUCT = pa.struct(
    {
        "line": pa.int32(),
        "line_hash": pa.int64(),
        "line_words": pa.int32(),
        "line_bytes": pa.int32(),
    }
)
_MEASURES_SCHEMA = ", ".join(f"{name} long" for name in QUALITY_METRICS)
_MEASURES_SCHEMA += ", lines array<struct<line: int, line_hash: long, line_words: int, line_bytes: int>>, sketch array<int>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    Attributes:
        min_words: Minimum word count, both before and after boilerplate removal.
        max_repeat_percent: Maximum percentage of a document's words covered by repeated trigrams.
        max_line_documents: A line is boilerplate if it appears in more than this many documents from
            its host, regardless of host size. Exact and near duplicates count as one document, so
            they don't cause each other to be rejected before deduplication can keep one.
        max_line_share: A short line must also appear in more than this fraction of its host's
            documents, because coincidental matches such as "Yes." increase with host size.
        max_removed_share: Maximum fraction of a document's words that may be removed as boilerplate.
        short_line_bytes: A line is short if it has fewer bytes, excluding punctuation and whitespace.
        min_copy_similarity: Minimum Jaccard similarity of word bigrams for near duplicates.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_line_share: float = 0.002
    max_removed_share: float = 0.5
    short_line_bytes: int = 10
    min_copy_similarity: float = 0.8


def assess_quality(
    documents: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row of ``documents``.

    Returns ``doc_id``, ``version`` (a hash of host and text), the ``QUALITY_METRICS``, ``base_failed``,
    ``removed_lines`` (zero-based line numbers), ``n_removed_words`` and ``kept``.

    Null or empty text has no words and is rejected. A null host is treated as a regular host.
    Duplicate rows get identical results. ``doc_id`` does not affect the result and may be null.
    Blank lines are never removed. Other columns are ignored, and empty input yields empty output.
    """
    host_hash = version(host).alias("host")
    texts = documents.select(
        document_id(), version(host, "text"), host_hash, sanitize_text()
    )
    metrics = spool(
        map_values(texts, "text", _MEASURES_SCHEMA, _compute_text_metrics),
        "text-measures",
    )
    joined = lookup(
        metrics.drop("lines", "sketch"),
        _find_boilerplate_lines(metrics, rules),
        ["version"],
        "doc_id",
        "left",
    )

    n_words = F.col("n_words")
    n_removed = F.zeroifnull("n_removed_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    boilerplate_failed = (n_removed > rules.max_removed_share * n_words) | (
        n_words - n_removed < rules.min_words
    )
    return joined.select(
        "doc_id",
        "version",
        *QUALITY_METRICS,
        *alias_columns(
            base_failed=base_failed,
            removed_lines=F.coalesce("removed_lines", F.array().cast("array<int>")),
            n_removed_words=n_removed,
            kept=~base_failed & ~boilerplate_failed,
        ),
    )


def apply_quality_rules(
    documents: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter documents with :func:`assess_quality` and strip their boilerplate, preserving all columns."""
    flagged = assess_quality(documents, host, rules).filter(
        ~F.col("kept") | (F.col("n_removed_words") > 0)
    )
    changes = flagged.select("version", "kept", "removed_lines").distinct()
    rows = nest_columns(documents, document_id(), version(host, "text"))
    valid_rows = lookup(rows, changes, ["version"], "doc_id", "left").filter(
        F.coalesce("kept", F.lit(True))
    )

    def strip_boilerplate(lines: Column) -> Column:
        line_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(F.transform(line_indices, lambda index: lines[index]), "\n")

    return unnest_columns(
        valid_rows,
        F.when(
            F.col("kept"), let(F.split(f"{ROW_COLUMN}.text", "\n"), strip_boilerplate)
        ),
    )


def _find_boilerplate_lines(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each affected document version."""
    lines = metrics.select("host", "version", "n_words", F.inline("lines"))
    n_documents = F.count_distinct("version")
    frequent_lines = (
        lines.groupBy(*_LINE_KEY)
        .agg(n_documents.alias("n"))
        .filter(F.col("n") > rules.max_line_documents)
    )
    shared_lines = spool(
        lookup(lines, frequent_lines.drop("n"), _LINE_KEY, "version").distinct(),
        "shared-lines",
    )

    n_originals = F.count_distinct(F.coalesce("original", "version"))
    candidates = (
        lookup(
            shared_lines,
            _find_near_duplicate_originals(metrics, shared_lines, rules),
            ["version"],
            "line",
            "left",
        )
        .groupBy(*_LINE_KEY, "line_bytes")
        .agg(n_originals.alias("n"))
        .filter(F.col("n") > rules.max_line_documents)
    )
    host_counts = metrics.groupBy("host").agg(n_documents.alias("n_of_host"))
    is_long = F.col("line_bytes") >= rules.short_line_bytes
    boilerplate = (
        lookup(materialize(candidates), host_counts, ["host"], "line_hash")
        .filter(is_long | (F.col("n") > rules.max_line_share * F.col("n_of_host")))
        .select(*_LINE_KEY)
    )
    return (
        lookup(shared_lines, boilerplate, _LINE_KEY, "version")
        .groupBy("version")
        .agg(
            *alias_columns(
                removed_lines=F.sort_array(F.collect_list("line")),
                n_removed_words=F.sum("line_words"),
            )
        )
    )


def _find_near_duplicate_originals(
    metrics: DataFrame, shared_lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Map each near-duplicate ``version`` in ``shared_lines`` to the version of its ``original``.

    Editing a line makes it unique, so among the documents containing a line, the original is the one
    with the highest fraction of its words in shared lines. Documents are compared only with that
    candidate rather than pairwise, which keeps the cost linear in the group size.
    """
    shared_ratios = shared_lines.groupBy("version").agg(
        (F.sum("line_words") / F.max("n_words")).alias("share")
    )
    best_candidate = F.max(F.struct("share", "original")).alias("best")
    line_candidates = (
        lookup(shared_lines, shared_ratios, ["version"], "line")
        .withColumnRenamed("version", "original")
        .groupBy(*_LINE_KEY)
        .agg(best_candidate)
        .transform(materialize)
    )
    doc_candidates = (
        lookup(shared_lines, line_candidates, _LINE_KEY, "version", stored=True)
        .groupBy("version")
        .agg(F.collect_set("best").alias("originals"))
    )

    sketches = metrics.select("doc_id", "version", "sketch")
    original_versions = line_candidates.select(
        F.col("best.original").alias("version")
    ).distinct()
    originals = (
        lookup(sketches, original_versions, ["version"], "doc_id")
        .drop("doc_id")
        .distinct()
        .toDF("original", "other")
    )
    pairs = lookup(sketches, doc_candidates, ["version"], "doc_id").select(
        "version", "sketch", F.inline("originals")
    )
    union_sketch = F.slice(
        F.sort_array(F.array_union("sketch", "other")), 1, _SKETCH_SIZE
    )
    intersection = F.array_intersect(union_sketch, F.array_intersect("sketch", "other"))
    return (
        lookup(pairs, originals, ["original"], "version")
        .filter(
            F.try_divide(F.size(intersection), F.size(union_sketch))
            >= rules.min_copy_similarity
        )
        .groupBy("version")
        .agg(best_candidate)
        .select("version", "best.original")
    )


def _compute_text_metrics(texts: pa.Array) -> list:
    data, offsets = flatten_bytes(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    n_words = count_per_text(is_word_start)
    word_chars = np.diff(offsets) - count_per_text(~in_word | (data >> 6 == 0b10))
    n_symbols = count_per_text(
        np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
    )
    word_bytes = data[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    encoded = texts.cast(pa.binary()).to_pylist()
    n_dup_lines, lines = zip(*map(_lines, encoded))
    n_repeat_words = _count_repeated_ngram_words(factorize(words), n_words)
    hashes = pa.array(lines, pa.list_(_LINE_STRUCT)), pa.array(
        map(_compute_minhash, encoded), pa.list_(pa.int32())
    )
    return [
        n_words,
        word_chars,
        n_symbols,
        np.array(n_dup_lines),
        n_repeat_words,
        *hashes,
    ]


def _count_repeated_ngram_words(
    word_ids: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text, extending repeated prefixes one word at a time."""
    text_ids = np.repeat(np.arange(len(n_words)), n_words)
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + _WINDOW_WORDS
        <= sizes_to_offsets(n_words)[text_ids + 1]
    )
    ngram_ids = text_ids[starts]
    for step in range(_WINDOW_WORDS):
        ngram_ids = factorize(ngram_ids * len(word_ids) + word_ids[starts + step])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(word_ids), bool)
    covered[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return np.bincount(text_ids[covered], minlength=len(n_words))


def _lines(text: bytes) -> tuple[int, list[tuple[int, int, int, int]]]:
    """Return the duplicate line count and each line's (number, hash, words, normalized bytes), skipping blank lines."""
    normalized = (
        text.decode()
        .lower()
        .encode()
        .translate(_DIGITS_TO_ZERO, _IGNORED_BYTES)
        .split(b"\n")
    )
    distinct_lines, lines = set(), []
    for line_number, line in enumerate(text.split(b"\n")):
        if n_words := len(line.split()):
            distinct_lines.add(line)
            lines.append(
                (
                    line_number,
                    xxh3_64_intdigest(normalized[line_number]) - 2**63,
                    n_words,
                    len(normalized[line_number]),
                )
            )
    return len(lines) - len(distinct_lines), lines


def _compute_minhash(text: bytes) -> np.ndarray:
    """Compute a bottom-k MinHash sketch of word bigrams, ignoring case and punctuation (Broder, 1997)."""
    words = text.decode().lower().encode().translate(None, _PUNCTUATION).split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    bigram_hashes = word_hashes[:-1] * _PAIR_MULTIPLIER + word_hashes[1:]
    return np.unique((bigram_hashes >> 32).astype(np.int32))[:_SKETCH_SIZE]
