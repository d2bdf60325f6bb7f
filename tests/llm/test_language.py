"""Test that the character models match reference Kneser-Ney and identify the language of held-out texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tillcast.llm import queries
from tillcast.llm.kneser_ney import (
    CharacterModels,
    extract_char_ngrams,
    count_ngrams,
    estimate_parameters,
)
from tillcast.llm.language import identify_languages, train_language_identifier
from tillcast.sources.tables import load

SYLLABLES = {
    "aa": "ka ri mo ten sul",
    "bb": "sch ü ber ung ka",
    "cc": "ción os ña ri que",
}
TRAINING_TEXTS = [
    [prose(seed, 40, syllables) for seed in range(5)]
    for syllables in ("ka ri mo 語 ten", "sch ü ber ka")
]
PROBE_TEXT = "kari zzz 語moten"


def reference_surprisals(training_texts: list[str], text: str) -> list[float]:
    def extract_ngrams(sample: str) -> list[str]:
        return [
            f"   {sample} ".replace("\n", " ")[i : i + 4]
            for i in range(len(sample) + 1)
        ]

    counts = {
        4: Counter(
            ngram for sample in training_texts for ngram in extract_ngrams(sample)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 2.0**-16
        ngram_counts = counts[len(ngram)]
        successor_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return compute_probability(ngram[1:])
        count_of_counts = Counter(ngram_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * compute_probability(ngram[1:])
        ) / sum(successor_counts)

    return [-math.log2(compute_probability(ngram)) for ngram in extract_ngrams(text)]


@pytest.fixture(scope="module")
def parameters(spark):
    rows = [
        (label, text) for label, texts in enumerate(TRAINING_TEXTS) for text in texts
    ]
    return estimate_parameters(
        count_ngrams(spark.createDataFrame(rows, "label int, text string"))
    )


def test_probabilities_match_reference_and_sum_to_one(parameters):
    (model,) = CharacterModels(parameters, [0]).resident
    assert model.bits(extract_char_ngrams([PROBE_TEXT])[0]) == pytest.approx(
        reference_surprisals(TRAINING_TEXTS[0], PROBE_TEXT), abs=1e-4
    )
    for ngram in extract_char_ngrams([PROBE_TEXT])[0]:
        continuations = ngram >> np.uint64(16) << np.uint64(16) | np.arange(
            2**16, dtype=np.uint64
        )
        assert np.exp2(-model.bits(continuations)).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("max_resident", [0, 150])
def test_models_over_broadcast_limit_score_with_all_ngrams(
    spark, parameters, monkeypatch, as_if_large, max_resident
):
    monkeypatch.setattr("tillcast.llm.kneser_ney._PARAMETERS_PER_BLOCK", 400)
    models = CharacterModels(parameters, [0, 1], max_resident)
    assert (
        max_resident / 4
        <= sum(len(part.hashes) for model in models.resident for part in model)
        <= max_resident
    )

    probes = [
        *enumerate(
            [PROBE_TEXT, "", "zzzzzzzz", TRAINING_TEXTS[0][0], TRAINING_TEXTS[1][0]]
        ),
        (0, PROBE_TEXT),
    ]
    actual = sorted(
        models.cross_entropies(
            spark.createDataFrame(probes, "n int, text string")
        ).collect()
    )
    for row, (_, text) in zip(actual, sorted(probes), strict=True):
        assert row.entropies == pytest.approx(
            [np.mean(reference_surprisals(texts, text)) for texts in TRAINING_TEXTS],
            abs=1e-5,
        )


def test_predictions_are_independent_of_broadcast_limit(spark):
    rows = [
        (n, prose(n, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 40, 100)
    ]
    df = documents(
        spark, [*rows, *((n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS))]
    )
    assert_same_rows(
        *(
            identify_languages(df, train_language_identifier(df, limit))
            for limit in (300, 10**6)
        )
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, prose(n, 20 + n % 90, SYLLABLES[lang]), lang)
        for n in range(900)
        for lang in SYLLABLES
    ]
    return train_language_identifier(
        documents(spark, [*rows, (None, None, "aa"), (1, "unlabelled", None)])
    )


def test_accepts_known_languages_and_rejects_unknown_language(spark, identifier):
    languages = [*SYLLABLES.items(), (None, "wy zh qo fff kari")]
    rows = [(n, prose(5000 + n, 30, languages[n % 4][1]), "wrong") for n in range(400)]
    predictions = collect_by_id(
        identify_languages(documents(spark, rows), identifier, reject_rate=0.02)
    )
    known_ids = [n for n in predictions if n % 4 < 3]
    assert all(predictions[n].lang_pred == languages[n % 4][0] for n in known_ids)
    assert sum(predictions[n].rejected for n in known_ids) <= 0.06 * len(known_ids)
    assert all(
        predictions[n].rejected and predictions[n].score < 0.5
        for n in predictions
        if n % 4 == 3
    )


def test_handles_edge_case_texts(spark, identifier):
    texts = [*EDGE_CASE_TEXTS, "123 !?", prose(1, 300_000, SYLLABLES["bb"])]
    df = with_conflicting_columns(documents(spark, texts))
    predictions = collect_by_id(identify_languages(df, identifier))
    for n, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            predictions[n].lang_pred in (SYLLABLES if has_letter else ["und"])
            and 0 <= predictions[n].score <= has_letter
        )
    assert predictions[len(texts) - 1].lang_pred == "bb"
    assert identify_languages(df.limit(0), identifier).count() == 0


def test_handles_minimal_or_empty_training_data(spark):
    df = documents(spark, [(0, "same", "b"), (0, "same", "a")])
    assert [
        row.lang_pred
        for row in identify_languages(df, train_language_identifier(df)).collect()
    ] == ["a"] * 2
    untrained = train_language_identifier(df.limit(0))
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(df, untrained).collect()
    } == {("und", 0.0)}


def test_query_accuracy_on_held_out_split(spark, folders):
    predictions = collect_by_id(queries.document_languages(spark, folders["medium"]))
    ground_truth = collect_by_id(load(spark, folders["medium"], "documents"))
    held_out_ids = [n for n in ground_truth if zlib.crc32(str(n).encode()) % 4 == 2]
    assert sorted(n for n in predictions if predictions[n].held_out) == sorted(
        held_out_ids
    )
    assert sum(
        predictions[n].lang_pred == ground_truth[n].lang for n in held_out_ids
    ) >= 0.97 * len(held_out_ids)
