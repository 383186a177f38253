"""Tests for URL rule matching, lexical features and the classifier's accuracy on unseen sites.

All URLs are synthetic, including those that look like spam.
"""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from pantrylens.llm import frames, queries, url_filter
from pantrylens.llm.url_features import entropy, lexical_features, url_host, url_path
from pantrylens.llm.url_filter import apply_rules, classify_urls, train_url_model
from tests.llm.support import prose, with_clashing_columns
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_rows,
    override_spark_conf,
)

PAGES_SCHEMA = "page_id long, url string"
LABELLED_SCHEMA = "url string, blocked boolean"

RULES = queries.URL_RULES | {
    "b.test/a": "allow",
    "test/abc": "block",
    "any.test": "block",
}

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?next=/en/",
    "HTTP://WWW.EXAMPLE.NET/EN/",
    "x://É.Example.net/en/#http://a.org/fr/",
    "http://notexample.net/en/",
    "http://example.net:80/en/",
    "http://internet/",
    "http://net/",
    "http://example.com/de",
    "http://a.example.com/de/\nb?c",
    "http://b.test/abc",
    "http://c.test/abc",
    "http://any.test",
    "/go?to=https://a.org/fr/1",
    "http://" + "a." * 20_000 + "org/fr/" + "b" * 200_000,
]


def reference_match_url(url: str | None, rules: dict[str, str]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host = host.encode().lower().decode()
    path = slash + path
    matches = []
    for rule in rules:
        domain = rule.partition("/")[0]
        if f".{host}".endswith(f".{domain}") and path.startswith(rule[len(domain) :]):
            matches.append((len(rule), len(domain), rule))
    rule = max(matches)[2] if matches else None
    return host, path, rule, rules.get(rule)


def generate_labelled_urls(
    rng: random.Random, site_ids: range
) -> list[tuple[str, bool]]:
    """Generate (url, blocked) rows. Spam has a random host, a long query or just a telltale TLD."""
    rows = []
    for site_id in site_ids:
        name = prose(rng, 2).replace(" ", "")
        tld = rng.choice(["test", "example"])
        if site_id % 8 == 0:
            name = f"{rng.getrandbits(48):x}"
        if site_id % 8 == 1:
            tld = "invalid"
        for _ in range(rng.randint(1, 4)):
            num_params = rng.randint(4, 7) if site_id % 8 == 2 else rng.randint(0, 2)
            query = "&".join(
                f"{prose(rng, 1)}={rng.randrange(99)}" for _ in range(num_params)
            )
            path = prose(rng, rng.randint(1, 4)).replace(" ", "/")
            rows.append((f"https://{name}.{tld}/{path}?{query}", site_id % 8 < 3))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_urls(random.Random(0), range(600)) + [
        (None, True),
        ("http://a.test/", None),
    ]
    train_df = with_clashing_columns(create_dataframe(spark, rows * 2, LABELLED_SCHEMA))
    return train_url_model(train_df, max_rows=1000, trees=8)


def test_apply_rules_matches_reference(spark):
    result_df = apply_rules(
        create_dataframe(spark, enumerate(EDGE_CASE_URLS), PAGES_SCHEMA), RULES
    ).drop("url")
    expected = [
        (page_id, *reference_match_url(url, RULES))
        for page_id, url in enumerate(EDGE_CASE_URLS)
    ]
    assert {row[3] for row in expected} == {None, *RULES}
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("rules", [{"a.test/": "deny"}, {"/path": "block"}])
def test_rejects_invalid_rules(spark, rules):
    with pytest.raises(ValueError, match="rule"):
        apply_rules(create_dataframe(spark, [], PAGES_SCHEMA), rules)


def test_entropy_matches_shannon_formula(spark):
    texts = [
        "",
        "a",
        "abab",
        "a\n\nb.\\1",
        "語\U0001f600\U0001f600é",
        "x" * 50_000 + "y",
    ]
    expected = [
        (
            page_id,
            0.0
            - sum(
                n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
            ),
        )
        for page_id, text in enumerate(texts)
    ]
    result_df = create_dataframe(spark, enumerate(texts), PAGES_SCHEMA).select(
        "page_id", entropy(col("url"))
    )
    assert_same_rows(result_df, expected)


def test_lexical_features_match_expected_values(spark):
    pages_df = create_dataframe(
        spark,
        [(1, "https://a-1.shop.test/x/y%20z.html?utm_source=f&p=22#top")],
        PAGES_SCHEMA,
    )
    url = col("url")
    features = pages_df.withColumns(
        lexical_features(url, url_host(url), url_path(url))
    ).first()
    lengths = (
        features.length,
        features.host_length,
        features.path_length,
        features.query_length,
    )
    assert lengths == (56, 13, 13, 17) and (
        features.host_depth,
        features.path_depth,
    ) == (3, 2)
    assert (features.digit_ratio, features.host_digit_ratio) == (5 / 56, 1 / 13)
    assert (features.parameters, features.tracking_parameters, features.escapes) == (
        2,
        1,
        1,
    )
    assert (features.host_hyphens, features.has_fragment, features.is_secure) == (
        1,
        1,
        1,
    )


def test_model_is_accurate_on_unseen_sites(spark, model):
    pages_df = create_dataframe(
        spark,
        generate_labelled_urls(random.Random(1), range(600, 900)),
        LABELLED_SCHEMA,
    )
    predictions = collect_rows(classify_urls(pages_df, {}, model)["blocked", "verdict"])
    assert sum(
        blocked == (verdict == "block") for blocked, verdict in predictions
    ) >= 0.97 * len(predictions)


def test_statistics_count_distinct_examples_and_hold_out_each_fold(model):
    rows = set(generate_labelled_urls(random.Random(0), range(600)))
    tld_stats = collect_rows(
        model.statistics.filter("kind = 'ending'")["urls", "blocks"]
    )
    assert sum(url_counts[-1] for url_counts, _ in tld_stats) == len(rows) > 1000
    assert sum(block_counts[-1] for _, block_counts in tld_stats) == sum(
        blocked for _, blocked in rows
    )
    assert all(
        sum(url_counts[-1] - count for count in url_counts) == url_counts[-1]
        for url_counts, _ in tld_stats
    )


def test_classifies_all_edge_cases_and_rules_override_model(spark, model):
    rows = [*enumerate(EDGE_CASE_URLS), *[(None, "http://x.invalid/")] * 2]
    pages_df = with_clashing_columns(create_dataframe(spark, rows, PAGES_SCHEMA))
    pages_df = pages_df.selectExpr(
        "*", "1 AS HOST", "2 AS features", "3 AS fold", "4 AS suffix"
    )
    result_df = classify_urls(pages_df, RULES, model)
    added_columns = {"host", "path", "rule", "verdict"}
    assert sorted(result_df.columns) == sorted(
        added_columns.union(pages_df.columns) - {"HOST"}
    )
    classified_rows = collect_rows(
        result_df["page_id", "url", "host", "path", "rule", "verdict", "score"]
    )
    assert_same_rows([row[:2] for row in classified_rows], rows)
    for _, url, *actual, verdict, score in classified_rows:
        *expected, rule_verdict = reference_match_url(url, RULES)
        assert actual == expected and 0 < score < 1
        assert verdict == (rule_verdict or ("block" if score >= 0.5 else "allow"))
    assert not collect_rows(classify_urls(pages_df.limit(0), RULES, model))


def test_predictions_are_unchanged_when_statistics_exceed_broadcast_limit(
    spark, model, monkeypatch
):
    monkeypatch.setattr(url_filter, "BROADCAST_SUFFIXES", 100)
    train_df = create_dataframe(
        spark, generate_labelled_urls(random.Random(0), range(600)), LABELLED_SCHEMA
    )
    large_model = train_url_model(train_df, max_rows=1000, trees=8)
    assert not model.large_kinds and large_model.large_kinds == {
        "domain",
        "subdomain",
        "section",
    }
    assert_same_rows(
        classify_urls(train_df, {}, large_model),
        collect_rows(classify_urls(train_df, {}, model)),
    )
    assert not collect_rows(classify_urls(train_df.limit(0), {}, large_model))


def test_pages_are_shuffled_at_most_once_and_hot_urls_skip_shuffle(
    spark, model, monkeypatch
):
    urls = [
        url for url, _ in generate_labelled_urls(random.Random(0), range(100))
    ] + EDGE_CASE_URLS
    pages_df = with_clashing_columns(
        create_dataframe(spark, enumerate(urls + [None] * 200), PAGES_SCHEMA)
    )
    expected = collect_rows(classify_urls(pages_df, RULES, model))

    monkeypatch.setattr(frames, "BROADCAST_IDS", 0)
    monkeypatch.setattr(url_filter, "CROWDED_PAGES", 100)
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = classify_urls(
            pages_df, RULES, replace(model, large_kinds={"domain", "section"})
        )
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        rows_with_partition = collect_rows(result_df.select("*", spark_partition_id()))
    assert_same_rows([row[:-1] for row in rows_with_partition], expected)
    # One shuffle for the pages and one for the scores.
    assert plan.count("Exchange hashpartitioning") == 2
    assert max(Counter(row[-1] for row in rows_with_partition).values()) <= 201


def test_large_site_does_not_skew_partitions(spark, model):
    pages_df = create_dataframe(
        spark, [(i, f"http://big.test/{i}") for i in range(2000)], PAGES_SCHEMA
    )
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        scored_df = url_filter._score_rows(
            apply_rules(pages_df, {}), replace(model, large_kinds={"domain"})
        )
        partition_sizes = Counter(
            pid
            for _, pid in collect_rows(scored_df.select("score", spark_partition_id()))
        )
    assert partition_sizes.total() == 2000 and max(partition_sizes.values()) < 700


@pytest.mark.parametrize(
    "labels, verdict", [([], "allow"), ([False], "allow"), ([True], "block")]
)
def test_empty_or_single_class_training_set_gives_constant_verdict(
    spark, labels, verdict
):
    model = train_url_model(
        create_dataframe(
            spark, [("http://a.test/", label) for label in labels], LABELLED_SCHEMA
        )
    )
    result_df = classify_urls(
        create_dataframe(spark, [(1, "http://b.test/")], PAGES_SCHEMA), {}, model
    )
    assert result_df.first().verdict == verdict


def test_url_verdicts_classifies_every_page_and_model_agrees_with_rules(spark, sample):
    urls_by_id = dict(
        collect_rows(spark.read.parquet(f"{sample}/pages.parquet")["page_id", "url"])
    )
    classified_rows = collect_rows(queries.url_verdicts(spark, sample))
    agreements = []
    assert sorted(row[0] for row in classified_rows) == sorted(urls_by_id)
    for page_id, *actual, verdict, score in classified_rows:
        *expected, rule_verdict = reference_match_url(
            urls_by_id[page_id], queries.URL_RULES
        )
        model_verdict = "block" if score >= 0.5 else "allow"
        assert actual == expected and verdict == (rule_verdict or model_verdict)
        agreements += [model_verdict == rule_verdict] if rule_verdict else []
    assert sum(agreements) >= 0.98 * len(agreements) > 0
