"""Mix data sources to target weights using balanced sampling of whole documents.

If a source's target is 1.4 times its size, each document is included once, and a second time with
probability 0.4. Independent sampling would miss the target because document sizes vary. The cube
method (Deville and Tillé, 2004) instead runs a random walk on the inclusion probabilities within the
null space of two constraints, the source's word count and document count, until nearly all are 0
or 1. This flight phase runs on small buckets in parallel, then repeats on the undecided documents.
The landing phase rounds the last few probabilities of each source to best match both totals.
"""

import random
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import column, alias_columns
from tillcast.llm.batches import map_values
from tillcast.llm.documents import (
    nest_columns,
    document_id,
    unnest_columns,
    version,
    sanitize_text,
)
from tillcast.scaling.lookup import lookup
from tillcast.scaling.ordered import add_row_numbers
from tillcast.sources.workspace import materialize, sized

BUCKET_DOCUMENTS = 2048

_LANDING_DOCUMENTS = 12
_ROUNDING_TOLERANCE = 1e-9
_UNITS_SCHEMA = "doc_id long, version long, stratum long, n_buckets long, words long, draw long, chance double"


def compute_document_sizes(documents: DataFrame, source: str = "source") -> DataFrame:
    """Return each row's ``doc_id``, ``version``, ``source`` and ``size`` (word count, split on ASCII whitespace)."""

    def count_words(texts):
        return [
            pa.array(
                [len(text.split()) for text in texts.cast(pa.binary()).to_pylist()],
                pa.int64(),
            )
        ]

    source_col = column(source).cast("string").alias("source")
    texts = documents.select(
        document_id(), version(source, "text"), source_col, sanitize_text()
    )
    return materialize(map_values(texts, "text", "size long", count_words))


def compute_source_targets(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float,
    max_epochs: float,
) -> DataFrame:
    """Return ``source_size``, ``n_documents`` and the ``target`` word count for each ``source``.

    ``budget`` times the total word count is allocated to the sources by weight. Each target is capped
    at ``max_epochs`` times its source's size, and the excess is redistributed by weight until no
    source exceeds its cap.

    Args:
        weights: A mapping from source to weight, where unlisted sources get 0, or a list of weights
            assigned cyclically to the sources in code point order, nulls last.
    """
    sources = sizes.groupBy("source").agg(
        *alias_columns(source_size=F.sum("size"), n_documents=F.count("*"))
    )
    sources = materialize(sources, sizes.count())
    n_sources, n_words = sources.agg(
        F.count("*"), F.zeroifnull(F.sum("source_size"))
    ).first()
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sizes.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        sources = lookup(
            sources, weights_df, ["source"], None, "left", stored=True
        ).fillna(0.0, "weight")
    else:
        cyclic_weight = F.lit([float(weight) for weight in weights])[
            (F.col("position") - 1) % len(weights)
        ]
        numbered_sources = add_row_numbers(
            sources, [], [F.col("source").isNull(), "source"], n_sources
        )
        sources = materialize(numbered_sources.withColumn("weight", cyclic_weight))

    # Water-filling: raise the level (words per unit of weight) until no additional source exceeds its cap.
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = cap < level * weight
        remaining_budget = budget * n_words - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        level_expr = F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        next_level, n_capped = sources.agg(level_expr, F.count_if(is_capped)).first()
        if next_level is None or n_capped == prev_n_capped:
            return sources.select(
                "source",
                "source_size",
                "n_documents",
                F.least(cap, level * weight).alias("target"),
            )
        level = max(level, next_level)
        prev_n_capped = n_capped


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_epochs: int = 2,
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix. See :func:`compute_source_targets`.

    Returns ``doc_id``, ``version``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and
    ``taken`` (copies times size). The result depends on the rows and the seed, not on partitioning.

    Null or empty text has size 0, and a source with no words has target 0 and contributes nothing.
    Null is a valid source and a valid ``doc_id``. Rows with the same id, source and text are all
    counted and are sampled as one unit. Other columns are ignored. Empty input returns no rows.
    """
    sizes = compute_document_sizes(documents, source)
    targets = compute_source_targets(sizes, weights, budget, max_epochs)
    with_targets = lookup(sizes, targets, ["source"], "doc_id", stored=True)
    epochs = F.zeroifnull(F.try_divide("target", "source_size"))
    prob = epochs - F.floor(epochs)
    units = (
        with_targets.filter(prob > 0)
        .groupBy(
            "doc_id",
            "version",
            version("source").alias("stratum"),
            F.ceil(F.col("n_documents") / BUCKET_DOCUMENTS).alias("n_buckets"),
        )
        .agg(
            *alias_columns(
                words=F.sum("size"),
                draw=F.xxhash64(F.lit(seed), "doc_id", "version"),
                chance=F.max(prob),
            )
        )
    )
    sampled = _draw_balanced_sample(units, sizes.count())
    copies = (F.floor(epochs) + F.zeroifnull("chance")).cast("int")
    return lookup(
        with_targets, sampled, ["doc_id", "version"], None, "left", stored=True
    ).select(
        "doc_id",
        "version",
        "source",
        "size",
        "source_size",
        "target",
        *alias_columns(copies=copies, taken=copies * F.col("size")),
    )


def apply_mix(
    documents: DataFrame, plan: DataFrame, source: str = "source"
) -> DataFrame:
    """Repeat each row of ``documents`` as many times as :func:`plan_mix` specifies, preserving all columns."""
    copies = (
        plan.filter(F.col("copies") > 0)
        .select("doc_id", "version", "copies")
        .distinct()
    )
    joined = lookup(
        nest_columns(documents, document_id(), version(source, "text")),
        copies,
        ["doc_id", "version"],
        None,
    )
    return unnest_columns(
        joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )


def _draw_balanced_sample(units: DataFrame, n_units: int) -> DataFrame:
    """Return the sampled units, each with ``chance`` set to 1."""
    fan_in = max(BUCKET_DOCUMENTS // _LANDING_DOCUMENTS, 2)
    sampled = units.limit(0)
    while True:
        buckets = sized(units, n_units).groupBy("stratum", F.pmod("draw", "n_buckets"))
        updated_units = materialize(
            buckets.applyInArrow(_sample_bucket, _UNITS_SCHEMA), n_units
        )
        sampled = sampled.unionByName(updated_units.filter(F.col("chance") == 1))
        undecided = updated_units.filter(~F.col("chance").isin(0.0, 1.0))
        if (n_units := undecided.count()) == 0:
            return sampled.select("doc_id", "version", "chance")
        units = undecided.withColumn("n_buckets", F.ceil(F.col("n_buckets") / fan_in))


def _sample_bucket(units: pa.Table) -> pa.Table:
    units = units.sort_by("draw")
    words = units["words"].to_pylist()
    n_buckets = units["n_buckets"][0].as_py()
    probs = units["chance"].to_pylist()
    rng = random.Random(f"{n_buckets}:{units['draw'][0]}")
    if n_buckets > 1:
        probs = run_flight_phase(probs, words, rng)
    else:
        probs = run_flight_phase(resolve_oversized_units(probs, words, rng), words, rng)
        probs = run_landing_phase(np.array(probs), np.array(words))
    return units.set_column(
        units.schema.get_field_index("chance"), "chance", pa.array(probs, pa.float64())
    )


def run_flight_phase(
    probs: list[float], words: list[int], rng: random.Random
) -> list[float]:
    """Move all but a few inclusion probabilities to 0 or 1, preserving both totals and each unit's expectation.

    For any three undecided units there is a direction that changes neither total: the cross product
    of their sizes with (1, 1, 1). Each step along it moves one probability to 0 or 1.
    """
    probs, active, pending = (
        list(probs),
        [],
        _get_undecided_units(probs, range(len(probs))),
    )
    while len(active) + len(pending) > _LANDING_DOCUMENTS:
        active.append(pending.pop())
        if len(active) == 3:
            a, b, c = (words[unit] for unit in active)
            _take_flight_step(
                probs,
                zip(active, (1, -1, 0) if a == b == c else (b - c, c - a, a - b)),
                rng,
            )
            active = _get_undecided_units(probs, active)
    return probs


def resolve_oversized_units(
    probs: list[float], words: list[int], rng: random.Random
) -> list[float]:
    """Balance each unit too large for the landing phase against all others, preserving only the word total."""
    probs, size_threshold = list(probs), sum(words) / _LANDING_DOCUMENTS
    for oversized in (
        unit for unit in range(len(words)) if words[unit] > size_threshold
    ):
        variances = {
            unit: prob * (1 - prob)
            for unit, prob in enumerate(probs)
            if unit != oversized
        }
        weighted_words = sum(
            variance * words[unit] for unit, variance in variances.items()
        )
        if weighted_words and 0 < probs[oversized] < 1:
            _take_flight_step(
                probs,
                [(oversized, -weighted_words / words[oversized]), *variances.items()],
                rng,
            )
    return probs


def _take_flight_step(
    probs: list[float], direction: Iterable[tuple[int, float]], rng: random.Random
) -> None:
    """Move ``probs`` in place along ``direction`` until one reaches 0 or 1.

    The step is randomly forward or backward, weighted so that all expectations are preserved.
    """
    components = [(unit, rate) for unit, rate in direction if rate]
    max_forward = min(((rate > 0) - probs[unit]) / rate for unit, rate in components)
    max_backward = min((probs[unit] - (rate < 0)) / rate for unit, rate in components)
    step = (
        max_forward
        if rng.random() * (max_forward + max_backward) < max_backward
        else -max_backward
    )
    for unit, rate in components:
        probs[unit] += step * rate
        if not _ROUNDING_TOLERANCE < probs[unit] < 1 - _ROUNDING_TOLERANCE:
            probs[unit] = float(round(probs[unit]))


def _get_undecided_units(probs: list[float], units: Iterable[int]) -> list[int]:
    return [unit for unit in units if 0 < probs[unit] < 1]


def run_landing_phase(probs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Round the few undecided probabilities to minimize the error in the word total, then the document total."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    roundings = (
        np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    errors = roundings - probs[undecided]
    # Being off by one document costs as much as being off by 1/20 of the mean document's word count.
    cost = (
        np.abs((errors * words[undecided]).sum(axis=1))
        + np.abs(errors.sum(axis=1)) * (1 + words.mean()) / 20
    )
    rounded = probs.copy()
    rounded[undecided] = roundings[np.argmin(cost)]
    return rounded
