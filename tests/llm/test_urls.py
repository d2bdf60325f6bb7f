"""URL rules match their specification, and the boosted trees generalize to unseen sites."""

import math
import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tillcast.llm import queries, recipe, urls
from tillcast.llm.boosting import BoostingSettings, fit_trees, predict_probability

CASES = {
    "http://a.NET/x": ("a.net", "/x", "net/", "block"),
    "http://www.Example.net/en/1?x=/#y": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "x://org/fr/a://b.net/": ("org", "/fr/a://b.net/", "org/fr/", "allow"),
    "https://example.com/DE/": ("example.com", "/DE/", None, "allow"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://Äcabinet#/": ("Äcabinet", "", None, "allow"),
    "http://long.org/" + "a" * 50_000: ("long.org", "/" + "a" * 50_000, None, "allow"),
    "a.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_rules_and_handles_edge_case_urls(spark):
    pages = spark.createDataFrame(
        [*enumerate(CASES), (0, "http://a.NET/x")], "page_id long, url string"
    )
    empty_model = urls.train_url_model(
        urls.label_by_keywords(pages.limit(0), ["casino"])
    )
    classified = urls.classify_urls(
        with_conflicting_columns(pages), empty_model, recipe.URL_RULES
    )
    assert [
        tuple(row[1:5])
        for _, row in sorted(collect_by_id(classified, "page_id").items())
    ] == list(CASES.values())
    assert classified.count() == len(CASES) + 1
    assert urls.classify_urls(pages.limit(0), empty_model).count() == 0


def test_entropy_matches_shannon_formula(spark):
    texts = ["", "aaaa", "abab", "a\n\n😀😀é/"]
    actual = (
        spark.createDataFrame([(text,) for text in texts], "url string")
        .select(urls._entropy("url"))
        .collect()
    )
    expected = [
        -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
        for text in texts
    ]
    assert [row[0] for row in actual] == pytest.approx(expected)


def test_trees_learn_feature_interaction(spark):
    df = spark.range(3000).select(
        *(F.pmod(F.hash("id", F.lit(name)), F.lit(20)).alias(name) for name in "abc")
    )
    df = df.withColumn("label", (F.col("a") > 5) != (F.col("b") > 12))
    trees = fit_trees(df, ["a", "b", "c"], "label", BoostingSettings(n_trees=3))
    assert df.filter((predict_probability(trees) > 0.5) != F.col("label")).count() == 0


def test_classifies_unseen_sites_by_lexical_features(spark):
    rng = random.Random(1)

    def generate_url(blocked: bool) -> str:
        name = "".join(rng.choices(["ba", "ko", "len", "mi", "tor"], k=3))
        if not blocked:
            return f"https://{name}.{rng.choice(['org', 'com'])}/news/{rng.randrange(9999)}.html"
        hex_name = f"{rng.getrandbits(40):x}"
        return "http://" + rng.choice(
            [
                f"{hex_name}.com/news/1.html",
                f"{name}.org/a.exe",
                f"{name}.com/?a=1&b=2&c",
            ]
        )

    labelled = [(n, generate_url(n % 3 == 0), n % 3 == 0) for n in range(1200)]
    df = spark.createDataFrame(labelled, "page_id long, url string, blocked boolean")
    model = urls.train_url_model(
        df.filter("page_id < 800"), BoostingSettings(n_trees=4)
    )
    predictions = collect_by_id(
        urls.classify_urls(df.filter("page_id >= 800"), model), "page_id"
    )
    assert (
        sum(
            (predictions[n].verdict == "block") == blocked
            for n, _, blocked in labelled[800:]
        )
        >= 0.97 * 400
    )


def test_model_learns_high_cardinality_suffixes(spark, as_if_large):
    extensions = ["".join(letters) for letters in permutations("bcdfjkmnqsv", 3)]
    blocked = set(random.Random(0).sample(extensions, len(extensions) // 2))
    rows = [
        (n, f"http://a.org/a.{extension}", extension in blocked)
        for n, extension in enumerate(extensions * 2)
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, blocked boolean")
    classified = urls.classify_urls(
        df, urls.train_url_model(df, BoostingSettings(n_trees=1))
    )
    assert_same_rows(
        classified.select("page_id", F.col("verdict") == "block"), df.drop("url")
    )


def test_query_blocks_abusive_hosts_without_python_udfs_or_shuffles(spark, folders):
    classified = queries.url_verdicts(spark, folders["medium"])
    unmatched_rows = classified.filter(F.col("rule").isNull()).collect()
    assert unmatched_rows and all(
        (row.verdict == "block") == ("-" in row.host) for row in unmatched_rows
    )
    plan = classified._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
