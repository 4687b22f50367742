"""Tests for URL rule matching and boosted-tree classification of unseen URLs. All URLs are synthetic."""

import math
import random
import string

import pytest
from pyspark.sql import functions as F

from candlemill.llm.boosting import BoostingParams, fit_boosted_trees
from candlemill.llm.url_filter import UrlRule, entropy, classify_urls, train_url_model
from candlemill.sources.stores import create_local_df
from tests.llm.corpora import collect_sorted_rows, with_clashing_columns, words

RULES = [
    *(
        UrlRule("block", "test", "/"),
        UrlRule("allow", "good.test", "/"),
        UrlRule("block", "good.test", "/ads/"),
    ),
    *(UrlRule("allow", "tie.example", ""), UrlRule("block", "tie.example", "")),
]
EXPECTED_URL_RESULTS = {
    "https://A.Good.TEST/Ads/?x=/ads/": ("a.good.test", "/Ads/", "good.test/", "allow"),
    "http://good.test/ads/1#top": ("good.test", "/ads/1", "good.test/ads/", "block"),
    "http://notgood.test/": ("notgood.test", "/", "test/", "block"),
    "http://good.test?next=http://b.test/": ("good.test", "", None, "allow"),
    "http://TIE.example": ("tie.example", "", "tie.example", "block"),
    "://É.test:80/\n": ("É.test:80", "/\n", None, "allow"),
    f"http://{'a.' * 20_000}test/{'b' * 50_000}": (
        f"{'a.' * 20_000}test",
        f"/{'b' * 50_000}",
        "test/",
        "block",
    ),
    "good.test/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def labelled_urls(spark, seeds):
    """Generate URLs, labelled as blocked for a random hex host, the .invalid suffix, or a deep path with many parameters."""
    rows = []
    for seed in seeds:
        rng = random.Random(seed)
        is_random_host = rng.random() < 0.15
        suffix = rng.choice(["example", "test", "test", "invalid"])
        name = (
            "".join(rng.choices(string.hexdigits, k=14))
            if is_random_host
            else "".join(words(2, seed))
        )
        depth = rng.randint(1, 6)
        parameters = rng.randint(0, 5)
        url = f"https://{name}.{suffix}/{'/'.join(words(depth, seed))}?{'&'.join(['a=b'] * parameters)}"
        rows.append(
            (
                seed,
                url,
                is_random_host or suffix == "invalid" or (depth > 3 and parameters > 2),
            )
        )
    return with_clashing_columns(
        create_local_df(spark, "page_id bigint, url string, blocked boolean", rows)
    )


def test_longest_matching_rule_applies_and_untrained_model_defaults_to_allow(spark):
    model = train_url_model(
        create_local_df(
            spark, "url string, blocked boolean", [("http://a.test/", None)]
        )
    )
    pages_df = create_local_df(
        spark,
        "page_id bigint, url string",
        [(None, url) for url in EXPECTED_URL_RESULTS] * 2,
    )
    classified_df = classify_urls(with_clashing_columns(pages_df), model, RULES).drop(
        "score"
    )
    assert collect_sorted_rows(classified_df) == collect_sorted_rows(
        [(None, *expected) for expected in EXPECTED_URL_RESULTS.values()] * 2
    )


def test_boosted_trees_classify_held_out_urls(spark, as_if_large):
    model = train_url_model(
        labelled_urls(spark, range(1200)), BoostingParams(trees=5, depth=4)
    )
    held_out_df = labelled_urls(spark, range(5000, 5600))
    classified_df = classify_urls(held_out_df, model).join(
        held_out_df.select("page_id", "blocked"), "page_id"
    )
    assert (
        classified_df.filter((F.col("verdict") == "block") == F.col("blocked")).count()
        > 0.98 * 600
    )


def test_decision_stump_uses_best_split_and_newton_step(spark):
    df = spark.range(100).selectExpr(
        "if(id = 99, NULL, id DIV 10) AS x", "id % 2 AS noise", "id >= 50 AS label"
    )
    [tree] = fit_boosted_trees(
        df, ["noise", "x"], "label", BoostingParams(trees=1, depth=1, learning_rate=1)
    ).trees
    assert (tree.feature, tree.threshold) == ("x", 4)
    assert (tree.low.value, tree.high.value) == pytest.approx((-25 / 13.5, 25 / 13.5))


def test_entropy(spark):
    actual = (
        spark.range(1)
        .select(*(entropy(F.lit(text)) for text in ("", "aaa", "abab", "a.😀")))
        .first()
    )
    assert tuple(actual) == pytest.approx((0, 0, 1, math.log2(3)))
