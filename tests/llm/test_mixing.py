"""Test that targets match a reference budget redistribution and that balanced sampling meets them without bias."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tillcast.llm import mixing, queries, recipe


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while weights:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets


def assert_balanced(rows, tolerance: float):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, rel=tolerance
        )
        # The document count needed to meet the target depends on whether the longest document is sampled.
        mean_size = max(sizes[source], 1) / len(source_rows)
        max_size_ratio = max(row.size for row in source_rows) / mean_size
        assert sum(row.copies for row in source_rows) == pytest.approx(
            target / mean_size, abs=1 + max_size_ratio
        )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = random.Random(0)
    word_counts = [rng.choice([0, 7, 7, rng.randrange(900)]) for _ in range(60)]
    probabilities = [rng.uniform(0.05, 0.95) for _ in word_counts]
    trials = np.array(
        [mixing.run_flight_phase(probabilities, word_counts, rng) for _ in range(1500)]
    )
    assert trials @ word_counts == pytest.approx(np.dot(probabilities, word_counts))
    assert trials.sum(axis=1) == pytest.approx(sum(probabilities))
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= 12
    assert trials.mean(axis=0) == pytest.approx(probabilities, abs=0.05)


def test_resolves_oversized_unit_without_bias():
    rng = random.Random(0)
    word_counts = [3000, *range(100, 160)]
    trials = np.array(
        [
            mixing.resolve_oversized_units([0.6] * 61, word_counts, rng)
            for _ in range(1500)
        ]
    )
    assert set(trials[:, 0]) == {0, 1} and trials @ word_counts == pytest.approx(
        0.6 * sum(word_counts)
    )
    assert trials.mean(axis=0) == pytest.approx(0.6, abs=0.05)


def test_query_meets_all_source_targets(spark, folders):
    assert_balanced(
        queries.source_mix(spark, folders["medium"]).collect(), tolerance=0.01
    )


def test_bucketed_sampling_of_skewed_source_is_balanced_and_deterministic(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(mixing, "BUCKET_DOCUMENTS", 64)
    rng = random.Random(1)
    sources = ["hot", "hot", "hot", "Z", "a", "é", None]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), None, rng.choice(sources))
        for n in range(1500)
    ]
    df = documents(spark, [*rows, (2000, None, None, "wordless")])
    plan_rows = recipe.build_standard_mix(df).collect()
    assert_balanced(plan_rows, tolerance=0.003)
    assert_same_rows(recipe.build_standard_mix(df.repartition(5)), plan_rows)


def test_mix_replicates_edge_case_rows_unchanged(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "other"),
        (None, "no id"),
        (50, "left out", "en", "unlisted"),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    plan_df = mixing.plan_mix(df, {"web": 1, "absent": 9}, budget=1.4)
    plan_rows = plan_df.collect()
    mixed_df = mixing.apply_mix(df, plan_df)
    assert Counter(row.size for row in plan_rows) == Counter(
        len((row[1] or "").encode().split()) for row in rows
    )
    assert mixed_df.columns == df.columns and set(mixed_df.collect()) <= set(
        df.collect()
    )
    expected_counts = Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts
    assert all((row.copies == 0) == (row.source == "unlisted") for row in plan_rows)
