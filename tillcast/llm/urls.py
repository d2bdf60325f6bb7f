"""Classify URLs as allowed or blocked using rules, with a fallback to gradient-boosted trees.

The model uses only lexical URL features, so it generalizes from labelled URLs to unlisted sites.
Feature extraction, training and scoring all use Spark SQL; no Python runs on the executors.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import evaluate_once, alias_columns
from tillcast.llm.boosting import BoostingSettings, Node, fit_trees, predict_probability
from tillcast.scaling.lookup import lookup
from tillcast.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_SUFFIX_COLUMNS = ("domain_suffix", "file_suffix")
_SUFFIX_PRIOR_URLS = 20
_MAX_INLINE_SUFFIXES = 500


class UrlRule(NamedTuple):
    """An allow or block rule that matches a host (including its subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees and per-``suffix`` ``statistics``: the share of labelled URLs and the block rate."""

    trees: Sequence[Node]
    suffixes: DataFrame
    block_rate: float


def extract_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``.

    Only ASCII letters are lower-cased. Returns an empty string if the URL has no ``://``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path after the host up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def label_by_keywords(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: ``blocked`` is true if the host contains a keyword."""
    pattern = f"(?<![a-z])({'|'.join(map(re.escape, keywords))})(?![a-z])"
    return pages.select(
        "url", extract_host(F.col("url")).rlike(pattern).alias("blocked")
    )


def train_url_model(
    labelled: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    sample_rows: int = 2_000_000,
) -> UrlModel:
    """Train the classifier on ``url`` and the boolean label ``blocked``, dropping rows where either is null.

    Args:
        sample_rows: Approximate maximum number of rows used to fit the trees, sampled by URL hash.
            Top-level domain and file extension statistics are computed over all rows.
    """
    labelled = labelled.select("url", "blocked").dropna()
    n_rows, n_blocked = labelled.agg(F.count("*"), F.count_if("blocked")).first()
    block_rate = n_blocked / max(n_rows, 1)
    n = F.count("*")
    smoothed_rate = (F.count_if("blocked") + _SUFFIX_PRIOR_URLS * block_rate) / (
        n + _SUFFIX_PRIOR_URLS
    )
    suffix_stats = materialize(
        _parse_urls(labelled)
        .select(F.explode(F.array(*_SUFFIX_COLUMNS)).alias("suffix"), "blocked")
        .groupBy("suffix")
        .agg(F.array(n / max(n_rows, 1), smoothed_rate).alias("statistics"))
    )
    features = _build_features(block_rate)
    sample = labelled.filter(
        F.pmod(F.xxhash64("url"), F.lit(max(n_rows, 1))) < sample_rows
    )
    train_df = materialize(
        _with_suffix_statistics(_parse_urls(sample), suffix_stats, "url").select(
            "blocked", *alias_columns(**features)
        )
    )
    return UrlModel(
        fit_trees(train_df, list(features), "blocked", settings),
        suffix_stats,
        block_rate,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each page.

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches,
    a page is blocked when its probability exceeds the threshold. Null URLs are treated as empty strings.
    Duplicate rows get the same verdict, extra columns are ignored, and empty input yields no rows.
    """
    host, path = F.col("host"), F.col("path")
    matched_rule = F.when(F.lit(False), F.array(F.lit(""), F.lit("")))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        matched_rule = matched_rule.when(
            is_match, F.lit([rule.host + rule.path, rule.verdict])
        )
    parsed = _with_suffix_statistics(
        _parse_urls(pages.select("page_id", "url")), model.suffixes, "page_id"
    )
    features_df = parsed.select(
        "page_id",
        host,
        path,
        evaluate_once(fitting=matched_rule, **_build_features(model.block_rate)),
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return features_df.withColumn(
        "block_probability", predict_probability(model.trees)
    ).select(
        "page_id",
        host,
        path,
        *alias_columns(
            rule=F.col("fitting")[0],
            verdict=F.coalesce(F.col("fitting")[1], model_verdict),
        ),
        "block_probability",
    )


def _parse_urls(df: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    parsed = df.withColumns(
        {
            "url": url,
            "host": extract_host(url),
            "path": extract_path(url),
            "query": query,
        }
    )
    return parsed.withColumns(
        {
            "domain_suffix": F.concat(
                F.lit("host"),
                F.regexp_extract("host", r"(\.[a-z0-9-]{1,63})(:\d*)?$", 1),
            ),
            "file_suffix": F.concat(
                F.lit("file"), F.regexp_extract("path", r"\.\w{1,8}$", 0)
            ),
        }
    )


def _with_suffix_statistics(
    parsed: DataFrame, suffix_stats: DataFrame, spread_by: str
) -> DataFrame:
    """Add domain and file suffix statistics, using a map literal for a small table and joins otherwise."""
    head_rows = suffix_stats.take(_MAX_INLINE_SUFFIXES + 1)
    if len(head_rows) <= _MAX_INLINE_SUFFIXES:
        stats_map = F.from_json(
            F.lit(json.dumps(dict(head_rows))), "map<string, array<double>>"
        )
        return parsed.withColumns(
            {
                f"{name}_statistics": F.try_element_at(stats_map, F.col(name))
                for name in _SUFFIX_COLUMNS
            }
        )
    joined = parsed
    for name in _SUFFIX_COLUMNS:
        lookup_df = suffix_stats.toDF(name, f"{name}_statistics")
        joined = lookup(
            joined, lookup_df, [name], spread_by, "left", stored=True, like=parsed
        )
    return joined


def _build_features(block_rate: float) -> dict[str, Column]:
    def count_matches(name: str, pattern: str) -> Column:
        return F.regexp_count(name, F.lit(pattern))

    def match_ratio(name: str, pattern: str) -> Column:
        return count_matches(name, pattern) / F.greatest(F.length(name), F.lit(1))

    features = {
        f"{name}_length": F.length(name) for name in ("url", "host", "path", "query")
    }
    features |= {
        "host_depth": count_matches("host", r"\."),
        "path_depth": count_matches("path", "/[^/]"),
        "host_hyphens": count_matches("host", "-"),
        "host_vowel_ratio": match_ratio("host", "[aeiou]"),
        "host_digit_ratio": match_ratio("host", "[0-9]"),
        "digit_ratio": match_ratio("url", "[0-9]"),
        "host_entropy": _entropy("host"),
        "entropy": _entropy("url"),
        "n_parameters": count_matches("query", "[^&;]+"),
        "n_escapes": count_matches("url", "[%@]"),
    }
    for name in _SUFFIX_COLUMNS:
        statistics = F.col(f"{name}_statistics")
        features[f"{name}_share"] = F.coalesce(statistics[0], F.lit(0.0))
        features[f"{name}_block_rate"] = F.coalesce(statistics[1], F.lit(block_rate))
    return features


def _entropy(name: str) -> Column:
    """Compute Shannon entropy in bits per character. Characters are sorted so run lengths give their counts."""
    sorted_chars = F.array_join(F.sort_array(F.split(name, "")), "")
    runs = F.regexp_extract_all(sorted_chars, F.lit(r"(?s)(.)\1*+"), 0)
    total = F.aggregate(
        runs, F.lit(0.0), lambda acc, run: acc + F.length(run) * F.log2(F.length(run))
    )
    n = F.greatest(F.length(name), F.lit(1))
    return F.log2(n) - total / n
