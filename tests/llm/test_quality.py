"""Test that quality metrics match a reference implementation and boilerplate removal is scoped to each host."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tillcast.llm import queries
from tillcast.llm.quality import (
    QUALITY_METRICS,
    QualityRules,
    apply_quality_rules,
    assess_quality,
)
from tillcast.sources.tables import load

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, len(words) < 50 or 100 * n_repeated > 50 * len(words)


def test_metrics_match_reference_for_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(0, 250_000), "a b", "c a b c"]),
        (3, "one"),
        (None, "no id", None, None),
    ]
    quality_df = assess_quality(with_conflicting_columns(documents(spark, rows)))
    expected = [(row[0], *reference_metrics(row[1])) for row in rows]
    assert_same_rows(
        quality_df.select("doc_id", *QUALITY_METRICS, "base_failed"), expected
    )


def test_query_computes_metrics_for_all_documents_and_keeps_valid_ones(spark, folders):
    results = collect_by_id(queries.quality_verdicts(spark, folders["medium"]))
    for row in load(spark, folders["medium"], "documents").collect():
        assert tuple(results[row.doc_id][1:7]) == reference_metrics(row.text)
    passed = [row for row in results.values() if not row.base_failed]
    assert (
        0.98 * len(passed)
        <= sum(row.kept for row in results.values())
        == sum(row.kept for row in passed)
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_removes_boilerplate_and_rejects_documents_with_too_little_text_left(
    spark, request, shuffled
):
    if shuffled:
        request.getfixturevalue("as_if_large")
    boilerplate = prose(900, 60)
    duplicate_text = prose(901, 80)
    rows = [
        (
            n,
            f"{prose(n, 100)}\n\n{boilerplate}\nPage {n}. ALL rights, reserved",
            "en",
            None,
        )
        for n in range(10, 22)
    ]
    rows += [
        (30, f"{prose(30, 10)}\n{boilerplate}", "en", None),
        (31, f"page 77 all rights reserved\n{duplicate_text}", "en", None),
    ]
    rows += [
        (40, f"{prose(40, 10)}\n{boilerplate}", "en", "elsewhere"),
        (41, None, "en", None),
    ]
    rows += [(n, duplicate_text, "en", None) for n in [50, *range(50, 80)]]
    df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )

    filtered_df = apply_quality_rules(df)
    expected = [(n, prose(n, 100) + "\n") for n in range(10, 22)] + [(40, rows[14][1])]
    expected += [(n, duplicate_text) for n in [31, 50, *range(50, 80)]]
    assert filtered_df.dtypes == df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text", "n_chars"),
        [(n, text, len(text)) for n, text in expected],
    )


def test_keeps_lines_within_host_frequency_threshold(spark):
    df = documents(spark, [prose(n, 60) + "\nshared" * (n < 12) for n in range(40)])
    assert (
        assess_quality(df, rules=QualityRules(max_line_share=0.3))
        .filter("n_removed_words > 0")
        .count()
        == 0
    )


def test_removes_many_boilerplate_lines_from_long_document(spark):
    content_lines = prose(0, 480_000).split("\n")
    df = documents(
        spark,
        [
            "\nshared\n".join(content_lines),
            *(prose(n, 60) + "\nshared" for n in range(1, 12)),
        ],
    )
    assert collect_by_id(apply_quality_rules(df))[0].text == "\n".join(content_lines)


def test_shared_passage_is_classified_consistently_in_small_and_large_sources(spark):
    passage = f"{prose(9000, 60)}\nAll rights reserved.\n版权所有不得转载"
    texts = [f"{prose(n, 100 if n < 6 else 15)}\n{passage}" for n in range(11)]
    texts += [f"{prose(n, 100)}\n{prose(9001, 60)}" for n in range(11, 21)]
    rows = [(n, text, "en", "small") for n, text in enumerate(texts)]
    rows += [(n, text, "en", "hot") for n, text in enumerate(texts, 100)]
    rows += [
        (n, prose(n, 60) + "\nYes." * (n < 1011), "en", "hot")
        for n in range(1000, 7000)
    ]
    results = collect_by_id(assess_quality(documents(spark, rows)))

    for start_id in (0, 100):
        actual = [
            (results[start_id + n].kept, results[start_id + n].n_removed_words)
            for n in range(len(texts))
        ]
        assert actual == [(True, 64)] * 6 + [(False, 64)] * 5 + [(True, 0)] * 10
    assert not any(results[n].removed_lines for n in range(1000, 7000))


@pytest.mark.parametrize("shuffled", [False, True])
def test_removes_boilerplate_from_near_duplicates_and_preserves_content(
    spark, request, shuffled
):
    if shuffled:
        request.getfixturevalue("as_if_large")
    paragraphs = "\n".join(prose(n, 150).replace("\n", " ") for n in (101, 102))
    texts = [prose(n, 60) for n in range(11)] + [
        f"{prose(103, 80)} copy {n}" for n in range(30)
    ]
    for original in (prose(100, 120), paragraphs):
        words = original.split(" ")
        texts += [
            original,
            *(
                " ".join([*words[:i], "edit", *words[i:]])
                for i in range(0, len(words), 3)
            ),
        ]
    filtered_df = apply_quality_rules(
        documents(spark, [f"{text}\nAll rights reserved." for text in texts])
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), list(enumerate(texts)))


def test_rejects_documents_below_min_words_after_boilerplate_removal(spark):
    df = documents(spark, [f"{prose(n, n)}\n{prose(900, 12)}" for n in range(44, 56)])
    expected = [(n + 12, False, 12, n >= 50) for n in range(44, 56)]
    assert_same_rows(
        assess_quality(df).select("n_words", "base_failed", "n_removed_words", "kept"),
        expected,
    )
