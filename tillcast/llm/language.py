"""Identify a text's language by choosing the character model with the lowest cross-entropy on the full text.

Even the best known language may be a poor fit. To detect this, one in eight training texts is held out
and scored by models fitted without it. These scores give each language's median cross-entropy, the
distribution of the excess over that median, and the temperature that calibrates the posterior.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import SettingsError
from tillcast.functions.arrays import array_sum, let
from tillcast.functions.columns import alias_columns
from tillcast.llm.documents import document_id, sanitize_text
from tillcast.llm.kneser_ney import (
    MAX_BROADCAST_PARAMETERS,
    CharacterModels,
    count_ngrams,
    estimate_parameters,
)
from tillcast.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_CALIBRATION_FOLDS = 8
_N_QUANTILES = 1000
_TEMPERATURES = (1.0, 2.0, 4.0, 8.0, 16.0, 32.0)
# Above roughly this length, variance between topics outweighs per-character sampling noise.
_TOPIC_CHARACTERS = 1000


@dataclass(frozen=True)
class LanguageIdentifier:
    """A character model per language, with calibration statistics from held-out texts."""

    languages: Sequence[str]
    models: CharacterModels | None
    usual_entropies: Sequence[float]
    excess_quantiles: Sequence[float]
    n_calibration_texts: int
    temperature: float


def train_language_identifier(
    documents: DataFrame, broadcast_limit: int = MAX_BROADCAST_PARAMETERS
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    Args:
        broadcast_limit: Maximum number of parameters to broadcast across all models. The rest stay in a table.
    """
    labelled = documents.select(F.col("lang").cast("string"), sanitize_text()).filter(
        F.col("lang").isNotNull()
    )
    languages = sorted(
        lang for (lang,) in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise SettingsError(f"lang has more than {MAX_LANGUAGES} values")
    n = len(languages)
    if not n:
        return LanguageIdentifier([], None, [], [], 0, 1.0)

    # Duplicate texts hash to the same fold. Models with labels below n are fitted without the calibration fold.
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    labelled = labelled.withColumn(
        "language", (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    )
    fold_counts = count_ngrams(
        labelled.withColumn("label", F.col("language") + is_held_out.cast("int") * n)
    )
    labels = F.array_distinct(F.array("label", F.col("label") % n + n))
    counts = (
        fold_counts.withColumn("label", F.explode(labels))
        .groupBy("label", "gram")
        .agg(F.sum("n").alias("n"))
    )
    parameters = estimate_parameters(materialize(counts))

    fitted_labels = {
        label for (label,) in parameters.select("label").distinct().collect()
    }
    calibration_models = CharacterModels(
        parameters,
        [i if i in fitted_labels else n + i for i in range(n)],
        broadcast_limit,
    )
    held_out = calibration_models.cross_entropies(
        labelled.filter(is_held_out).select("language", "text")
    )
    models = CharacterModels(parameters, range(n, 2 * n), broadcast_limit)
    return LanguageIdentifier(
        languages, models, *_calibrate(materialize(held_out.filter("has_letter")), n)
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier, reject_rate: float = 0.005
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``rejected`` and ``cross_entropy`` (bits per character) per row.

    ``lang_pred`` is the best-fitting known language, with ties broken alphabetically. It is ``rejected``
    if the fraction of held-out texts that fit their own language as poorly is below ``reject_rate``.
    ``score`` is its posterior probability, scaled down proportionally for rejected texts.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if no language
    was trained. Predictions depend only on ``text``. Empty input returns an empty DataFrame.
    """
    texts = documents.select(document_id(), sanitize_text())
    if identifier.models is None:
        null_double = F.lit(None).cast("double")
        return _select_predictions(
            texts.withColumn("has_letter", F.lit(False)),
            F.lit(None),
            null_double,
            F.lit(True),
            null_double,
        )

    min_entropy = F.col("lowest")
    length = F.col("length")
    p_value = F.col("typicality")
    best_index = F.array_position("entropies", min_entropy) - 1
    excess = _excess_entropy(
        min_entropy,
        _double_array_literal(identifier.usual_entropies)[best_index],
        length,
    )
    quantile_rank = let(
        excess,
        lambda x: F.size(
            F.filter(
                _double_array_literal(identifier.excess_quantiles), lambda q: q < x
            )
        ),
    )
    n_worse = (1 - quantile_rank / _N_QUANTILES) * identifier.n_calibration_texts
    scored = (
        identifier.models.cross_entropies(texts)
        .withColumn("lowest", F.array_min("entropies"))
        .withColumn("typicality", (n_worse + 1) / (identifier.n_calibration_texts + 1))
    )
    score = _posterior(min_entropy, identifier.temperature) * (
        p_value / F.greatest(p_value, F.lit(reject_rate))
    )
    return _select_predictions(
        scored,
        F.lit(list(identifier.languages))[best_index],
        score,
        p_value < reject_rate,
        min_entropy,
    )


def _select_predictions(
    scored: DataFrame,
    language: Column,
    score: Column,
    rejected: Column,
    entropy: Column,
) -> DataFrame:
    has_letter = F.col("has_letter")
    return scored.select(
        "doc_id",
        *alias_columns(
            lang_pred=F.when(has_letter, language).otherwise(UNDETERMINED),
            score=F.when(has_letter, score).otherwise(0.0),
            rejected=~has_letter | rejected,
            cross_entropy=F.when(has_letter, entropy),
        ),
    )


def _posterior(entropy: Column, temperature: float) -> Column:
    """Return the posterior probability of the language with this cross-entropy, normalized over ``entropies``."""
    return 1 / array_sum(
        F.col("entropies"),
        lambda other: F.pow(2, (entropy - other) * F.col("length") / temperature),
    )


def _excess_entropy(entropy: Column, baseline: Column, length: Column) -> Column:
    """Return the excess cross-entropy over the baseline, normalized to be comparable across text lengths."""
    return (entropy - baseline) / (1 / length + 1 / _TOPIC_CHARACTERS) ** 0.5


def _double_array_literal(values: Sequence[float]) -> Column:
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values)})").cast(
        "array<double>"
    )


def _calibrate(
    held_out: DataFrame, n_languages: int
) -> tuple[list[float], list[float], int, float]:
    true_lang_entropy = F.col("entropies")[F.col("language")]
    # Use exact percentiles of rounded values so that the result doesn't depend on row order.
    medians = dict(
        held_out.groupBy("language")
        .agg(F.median(F.round(true_lang_entropy, 3)))
        .collect()
    )
    baselines = [
        medians.get(index, max(medians.values(), default=0.0))
        for index in range(n_languages)
    ]

    def brier_loss(temperature: float) -> Column:
        return F.round(F.avg((1 - _posterior(true_lang_entropy, temperature)) ** 2), 9)

    excess = F.round(
        _excess_entropy(
            true_lang_entropy,
            _double_array_literal(baselines)[F.col("language")],
            F.col("length"),
        ),
        1,
    )
    quantile_levels = _double_array_literal(
        [(index + 1) / _N_QUANTILES for index in range(_N_QUANTILES)]
    )
    quantiles, n_texts, *losses = held_out.agg(
        F.percentile(excess, quantile_levels),
        F.count("*"),
        *map(brier_loss, _TEMPERATURES),
    ).first()
    temperature = _TEMPERATURES[losses.index(min(losses))] if n_texts else 1.0
    return baselines, quantiles or [], n_texts, temperature
