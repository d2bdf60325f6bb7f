"""Detect and redact personal data (PII) using rules and context patterns learned from the corpus.

Rules find the seeds: e-mail and IP addresses, card and phone numbers, and random-looking secrets.
The words around each seed form patterns, and all identifier-like tokens in the corpus are instances.
Bootstrapping on this bipartite graph alternates between scoring patterns from the instances of one
kind that they match and scoring unlabelled instances from their high-confidence patterns (Agichtein
and Gravano, "Snowball", 2000). For example, ``tel : _`` is learned from international phone numbers
and then matches local ones.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import alias_columns
from tillcast.llm.batches import map_values
from tillcast.llm.documents import (
    ROW_COLUMN,
    nest_columns,
    document_id,
    unnest_columns,
    version,
    sanitize_text,
)
from tillcast.llm.identifiers import BASE_KINDS, index_seeds, mentions
from tillcast.scaling.lookup import lookup
from tillcast.sources.workspace import materialize, sized, spool

RULE, SEED, PATTERN = "rule", "seed", "pattern"

_MENTIONS_SCHEMA = "mentions array<struct<start: int, end: int, kind: string, value: string, patterns: array<string>>>"
_MENTION_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.utf8(),
        "value": pa.utf8(),
        "patterns": pa.list_(pa.utf8()),
    }
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for pattern scoring. Instances are distinct values, so duplicate texts add no evidence.

    A pattern's confidence for a kind is the summed confidence of its instances of that kind, divided
    by the sum of ``doubt`` (a smoothing term) and the confidences of all its instances. Each
    unlabelled instance contributes ``unknown_weight``.

    Attributes:
        min_confidence: Minimum confidence for a pattern to produce spans.
        iterations: Maximum number of scoring rounds. Stops early if no new instances are found.
    """

    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    doubt: float = 3.0
    iterations: int = 3


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``version`` (a hash of the text) and the PII ``spans`` for each row of ``documents``.

    A span has ``start`` and ``end`` in code points, a ``kind``, a ``confidence``, and an ``origin``:
    ``rule``, ``seed`` or ``pattern``. Spans are sorted by start, then in ``BASE_KINDS`` order; spans of
    different base kinds may overlap. Null or empty text has no spans. ``doc_id`` does not affect
    detection, and duplicate rows get identical spans. Other columns are ignored. Empty input returns
    no rows.

    Args:
        seeds: Additional known identifiers as ``kind`` and ``value``, such as a few staff numbers.
            Values of any length or format are matched anywhere in the text, case-sensitively and as
            whole words, so they may overlap other spans. All values are broadcast to every task.
    """
    broadcast_index = None
    if seeds is not None:
        seed_kinds = materialize(
            seeds.dropna(subset="kind")
            .groupBy("value")
            .agg(F.min("kind").alias("listed"))
        )
        values = (
            value
            for (value,) in seed_kinds.select(sanitize_text("value")).toLocalIterator()
        )
        broadcast_index = documents.sparkSession.sparkContext.broadcast(
            index_seeds(values)
        )

    def extract_mentions(texts):
        seed_index = broadcast_index and broadcast_index.value
        return [
            pa.array(
                [mentions(text, seed_index) for text in texts.to_pylist()],
                pa.list_(_MENTION_TYPE),
            )
        ]

    texts = documents.select(document_id(), version("text"), sanitize_text())
    scanned = spool(
        map_values(texts, "text", _MENTIONS_SCHEMA, extract_mentions), "mentions"
    )
    mentions_df = scanned.select("doc_id", "version", F.inline("mentions")).withColumn(
        "origin", F.lit(RULE)
    )
    if seeds is not None:
        origin = F.when(F.col("kind").isNull(), SEED).otherwise(RULE)
        mentions_df = lookup(
            mentions_df, seed_kinds, ["value"], "doc_id", "left", stored=True
        )
        mentions_df = mentions_df.withColumns(
            {"origin": origin, "kind": F.coalesce("kind", "listed")}
        )

    n_edges = mentions_df.agg(F.sum(F.size("patterns") + 1)).first()[0] or 0
    span_keys = ["version", "start", "end"]
    labelled = mentions_df.filter(F.col("kind").isNotNull()).select(
        *span_keys, "kind", "origin", F.lit(1.0).alias("confidence")
    )
    unlabelled = mentions_df.filter(F.col("kind").isNull()).select(
        "doc_id", *span_keys, F.explode("patterns").alias("pattern")
    )
    matched = lookup(
        unlabelled,
        _learn_patterns(mentions_df, n_edges, settings),
        ["pattern"],
        "doc_id",
        stored=True,
    )
    inferred = sized(_select_most_confident(matched, span_keys), n_edges).withColumn(
        "origin", F.lit(PATTERN)
    )

    rank = F.array_position(F.lit(list(BASE_KINDS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", "kind", "origin", "confidence")
    sorted_spans = F.transform(
        F.sort_array(F.collect_set(span)), lambda x: x.dropFields("rank")
    )
    spans = (
        labelled.unionByName(inferred)
        .groupBy("version")
        .agg(sorted_spans.alias("spans"))
    )
    rows = lookup(
        scanned.select("doc_id", "version"),
        sized(spans, n_edges),
        ["version"],
        "doc_id",
        "left",
    )
    return rows.withColumn("spans", F.coalesce("spans", F.array()))


def redact(documents: DataFrame, detections: DataFrame) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with ``[KIND]``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder. Texts without spans, including nulls, are
    unchanged and never leave the JVM.
    """

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    spans = detections.filter(F.size("spans") > 0).select("version", "spans").distinct()
    rows = lookup(
        nest_columns(documents, document_id(), version("text")),
        spans,
        ["version"],
        "doc_id",
        "left",
    )
    pii_text = F.when(
        F.col("spans").isNotNull(), F.make_valid_utf8(f"{ROW_COLUMN}.text")
    )
    return unnest_columns(
        rows.withColumn("text", F.arrow_udf(redact_batch, "string")(pii_text, "spans")),
        F.col("text"),
    )


def _learn_patterns(
    mentions_df: DataFrame, n_edges: int, settings: BootstrapSettings
) -> DataFrame:
    """Bootstrap patterns from the mentions' ``value``, ``kind`` and ``patterns`` columns.

    Returns ``pattern``, ``kind`` and ``confidence`` for patterns that meet the confidence threshold.
    """
    edges = materialize(
        mentions_df.select("value", F.explode("patterns").alias("pattern")).distinct(),
        n_edges,
    )
    seeds = (
        mentions_df.filter(F.col("kind").isNotNull())
        .groupBy("value")
        .agg(F.min("kind").alias("kind"))
    )
    labelled = materialize(seeds.withColumn("confidence", F.lit(1.0)), n_edges)
    patterns = _score_patterns(edges, n_edges, labelled, settings)
    for _ in range(settings.iterations - 1):
        matched = _select_most_confident(
            lookup(edges, patterns, ["pattern"], "value", stored=True), ["value"]
        )
        newly_labelled = materialize(
            matched.join(labelled, "value", "left_anti"), n_edges
        )
        if newly_labelled.count() == 0:
            break
        labelled = labelled.unionByName(newly_labelled)
        patterns = _score_patterns(edges, n_edges, labelled, settings)
    return patterns


def _score_patterns(
    edges: DataFrame, n_edges: int, labelled: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    # Decimal sums are exact, so partitioning can't affect whether a pattern meets the threshold.
    weight = F.coalesce("confidence", F.lit(settings.unknown_weight)).cast(
        "decimal(8,6)"
    )
    support_by_kind = (
        lookup(edges, labelled, ["value"], "pattern", "left", stored=True)
        .groupBy("pattern", "kind")
        .agg(F.sum(weight).alias("support"))
        .transform(sized, n_edges)
    )
    top_kind = F.max(F.when(F.col("kind").isNotNull(), F.struct("support", "kind")))
    confidence = top_kind["support"] / (F.sum("support") + float(settings.doubt))
    scored = support_by_kind.groupBy("pattern").agg(
        *alias_columns(kind=top_kind["kind"], confidence=confidence)
    )
    return materialize(
        scored.filter(F.col("confidence") >= settings.min_confidence), n_edges
    )


def _select_most_confident(matches: DataFrame, keys: list[str]) -> DataFrame:
    return (
        matches.groupBy(*keys)
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select(*keys, "best.*")
    )


def _redact_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
