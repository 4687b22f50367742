"""Allow or block URLs using explicit rules, falling back to boosted trees over lexical URL features.

Training and scoring use only DataFrame functions. Scoring is a single scan with a lookup of suffix statistics.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.boosting import BoostedTrees, BoostingParams, fit_boosted_trees
from candlemill.operators.skew import broadcast_or_salted_join
from candlemill.sources.stores import materialize

# URL suffix types to keep statistics for, each mapped to its source column and extraction regex.
SUFFIX_PATTERNS = {
    "top_level": ("host", r"(?:\A|\.)([^.]*)\z"),
    "domain": ("host", r"(?:\A|\.)([^.]*\.[^.]*)\z"),
    "extension": ("path", r"\.([^./]*)\z"),
}
# Avoid target leakage: the block rate of a rarer suffix would reveal the labels of its few URLs.
MIN_SUFFIX_URLS = 20
UNKNOWN_SUFFIX_RATE = -1.0


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


class UrlModel(NamedTuple):
    """Boosted trees, plus the materialized labelled ``urls`` count and ``block_rate`` per ``kind`` and ``suffix``."""

    trees: BoostedTrees
    suffixes: DataFrame


def train_url_model(
    labelled_urls: DataFrame, boosting: BoostingParams = BoostingParams()
) -> UrlModel:
    """Train on the ``url`` and boolean ``blocked`` columns. Unlabelled rows are dropped; duplicates are kept."""
    parsed_urls = materialize(
        with_host_and_path(
            labelled_urls.select("url", "blocked").dropna(subset="blocked")
        ),
        "labelled-urls",
    )
    suffix_stats = (
        parsed_urls.select(
            "blocked", *(_extract_suffix(kind).alias(kind) for kind in SUFFIX_PATTERNS)
        )
        .unpivot("blocked", list(SUFFIX_PATTERNS), "kind", "suffix")
        .groupBy("kind", "suffix")
        .agg(
            F.count("*").alias("urls"),
            F.avg(F.col("blocked").cast("int")).alias("block_rate"),
        )
    )
    suffix_stats = materialize(
        suffix_stats.filter(F.col("urls") >= MIN_SUFFIX_URLS), "suffixes"
    )
    features_df = materialize(
        _with_features(parsed_urls, suffix_stats).drop("url", "host", "path"),
        "url-features",
    )
    feature_cols = [name for name in features_df.columns if name != "blocked"]
    return UrlModel(
        fit_boosted_trees(features_df, feature_cols, "blocked", boosting), suffix_stats
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, returning ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict`` and ``score``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, ``rule`` is null and the
    URL is blocked when its score exceeds ``threshold``. A null URL is treated as an empty string. A model trained
    without labels allows every URL.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    decision_cols = {
        "rule": F.coalesce(
            *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
        ),
        "score": model.trees.probability(),
    }
    verdict = F.coalesce(
        "rule.verdict", F.when(F.col("score") > threshold, "block").otherwise("allow")
    )
    return (
        _with_features(
            with_host_and_path(pages.select("page_id", "url")), model.suffixes
        )
        .withColumns(decision_cols)
        .select(
            "page_id",
            "host",
            "path",
            F.col("rule.name").alias("rule"),
            verdict.alias("verdict"),
            "score",
        )
    )


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``, parsed after the first ``://``. Both are empty if it is missing."""
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return urls.withColumns(
        {
            "url": url,
            "host": F.translate(host, ascii_uppercase, ascii_lowercase),
            "path": path,
        }
    )


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy of ``text`` in bits, or 0 for an empty string."""
    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    probabilities = F.transform(
        characters, lambda char: 1 - F.length(F.replace(text, char)) / F.length(text)
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def _extract_suffix(kind: str) -> Column:
    return F.regexp_extract(*SUFFIX_PATTERNS[kind], 1)


def _with_features(urls: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    def count_matches(col_name: str, pattern: str) -> Column:
        return F.regexp_count(col_name, F.lit(pattern))

    lexical_features = {
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", r"[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "parameters": count_matches("query", r"[^&;]+"),
        **{
            f"{part}_length": F.length(part)
            for part in ("url", "host", "path", "query")
        },
        **{
            f"{part}_digits": count_matches(part, "[0-9]")
            / F.greatest(F.length(part), F.lit(1))
            for part in ("url", "host")
        },
        **{f"{part}_entropy": entropy(F.col(part)) for part in ("url", "host")},
        **{
            f"{kind}_length": F.length(_extract_suffix(kind))
            for kind in SUFFIX_PATTERNS
        },
    }
    features_df = urls.withColumn("row_hash", F.xxhash64(*urls.columns))
    for kind in SUFFIX_PATTERNS:
        renames = {name: f"{kind}_{name}" for name in ("urls", "block_rate")}
        lookup_df = (
            suffix_stats.filter(F.col("kind") == kind)
            .drop("kind")
            .withColumnsRenamed(renames)
        )
        features_df = broadcast_or_salted_join(
            features_df.withColumn("suffix", _extract_suffix(kind)),
            lookup_df,
            ["suffix"],
            "row_hash",
        )
        features_df = features_df.fillna(UNKNOWN_SUFFIX_RATE, list(renames.values()))
    query = F.regexp_extract("url", r"\A[^?#]*\?([^#]*)", 1)
    return (
        features_df.withColumn("query", query)
        .withColumns(lexical_features)
        .drop("query", "suffix", "row_hash")
    )
