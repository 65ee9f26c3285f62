"""Tests for URL rules against brute-force itemset enumeration. All URLs are synthetic."""

import random
import warnings
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_matches_sql,
    with_extra_columns,
    records,
)
from tests.support import assert_rows, make_df
from tidemark.llm import queries, queries_sql
from tidemark.llm.url_filter import (
    RULES_SCHEMA,
    MiningConfig,
    classify_urls,
    mine_rules,
)

LABELLED_SCHEMA = "url string, blocked boolean"


def reference_rules(baskets, least, min_confidence):
    def subsets(tokens):
        return [
            itemset
            for n in range(1, len(tokens) + 1)
            for itemset in combinations(tokens, n)
        ]

    itemset_counts = Counter(
        itemset for tokens, _ in baskets for itemset in subsets(tokens)
    )
    rule_counts = Counter(
        (itemset, verdict) for tokens, verdict in baskets for itemset in subsets(tokens)
    )
    confidences = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= least
    }
    return [
        (confidence, rule_counts[tokens, verdict] / len(baskets), verdict, list(tokens))
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= min_confidence
        and all(
            confidences[itemset, verdict] < confidence
            for itemset in subsets(tokens)[:-1]
        )
    ]


def test_rules_and_verdicts_match_brute_force(large_spark):
    rng, rows, tokens = random.Random(1), [], {}
    for n in range(400):
        host, *path = (rng.choice(words) for words in ("abc", "def", "gh"))
        url = f"https://{host}.test/{n}/{'-'.join(path)}"
        tokens[url] = sorted(
            [f"host:{host}", "host:test", *(f"path:{word}" for word in path)]
        )
        rows.append(
            (url, rng.random() < (0.95 if (host, path[0]) == ("a", "d") else 0.15))
        )
    baskets = [(tokens[url], "block" if blocked else "allow") for url, blocked in rows]
    expected = reference_rules(baskets, least=20, min_confidence=0.85)
    assert ["host:a", "path:d"] in [rule[3] for rule in expected if rule[2] == "block"]

    labelled_df = make_df(
        large_spark, LABELLED_SCHEMA, [*rows, ("https://a.test/d", None)]
    )
    rules_df = mine_rules(
        labelled_df, MiningConfig(min_support=0.05, min_confidence=0.85)
    )
    assert_rows(rules_df, expected, "confidence", "support", "verdict", "antecedent")
    for row in records(classify_urls(labelled_df.dropna(), rules_df)):
        matching_rules = [
            rule for rule in expected if set(rule[3]) <= set(tokens[row["url"]])
        ]
        best_rule = max(matching_rules, default=(0, 0, "allow", None))
        assert (row["verdict"], row["mined_rule"]) == best_rule[2:]


def test_rules_for_long_urls_match_brute_force(spark):
    rng, rows, baskets = random.Random(2), [], []
    for _ in range(150):
        words = sorted(rng.sample("abcdefghijkl", rng.randint(8, 11)))
        blocked = rng.random() < (0.9 if {"a", "b", "c"} <= set(words) else 0.2)
        rows.append((f"https://test/{'/'.join(words)}", blocked))
        tokens = ["host:test", *(f"path:{word}" for word in words)]
        baskets.append((tokens, "block" if blocked else "allow"))
    rules_df = mine_rules(
        make_df(spark, LABELLED_SCHEMA, rows), MiningConfig(min_confidence=0.8)
    )
    expected = reference_rules(baskets, least=3, min_confidence=0.8)
    assert_rows(rules_df, expected, "confidence", "support", "verdict", "antecedent")


def test_tokens_shared_by_both_classes_do_not_allow_blocked_url(spark):
    news_url, casino_url = (
        f"https://www.{name}.example.com/en/1?page=2&ref=x"
        for name in ("news", "casino-win")
    )
    labelled_df = make_df(
        spark, LABELLED_SCHEMA, [(news_url, False)] * 900 + [(casino_url, True)] * 100
    )
    classified_df = classify_urls(labelled_df.distinct(), mine_rules(labelled_df))
    assert_rows(
        classified_df, [(news_url, "allow"), (casino_url, "block")], "url", "verdict"
    )


def test_antecedent_grows_to_exclude_all_counterexamples(spark):
    words = "abcdefghij"
    paths = [words] * 3 + [words.replace(word, "") for word in words]
    rows = [(f"https://test/{'/'.join(path)}", path == words) for path in paths]
    expected = [([f"path:{word}" for word in words], "block", 1.0)]
    rules_df = mine_rules(make_df(spark, LABELLED_SCHEMA, rows))
    assert_rows(rules_df, expected, "antecedent", "verdict", "confidence")


def test_listed_rules_take_precedence_and_use_longest_match(spark):
    long_path = "/" + "x/" * 100_000 + "casino"
    cases = [
        (
            "http://M.Example.ORG/en/12?q#f",
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/2/casino",
            "example.org",
            "/en/2/casino",
            "org/",
            "allow",
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("x://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://É.com/DE/", "É.com", "/DE/", None, "allow"),
        ("http://a.org?u=http://b.com/de/", "a.org", "", None, "allow"),
        ("http://a.org:80/casino\n", "a.org:80", "/casino\n", None, "block"),
        (f"http://a.test{long_path}", "a.test", long_path, None, "block"),
        *[
            (url, "", "", None, "allow")
            for url in (None, "", "example.org/es/casino", None)
        ],
    ]
    tied_rules = [
        (["path:casino"], verdict, 1.0, 0.1, "path:casino")
        for verdict in ("allow", "block")
    ]
    rules_df = make_df(spark, RULES_SCHEMA, tied_rules)
    pages_df = with_extra_columns(
        make_df(spark, "url string", [case[:1] for case in cases]), "host", "rule"
    )
    classified_df = classify_urls(pages_df, rules_df, queries.URL_RULES)
    assert_rows(classified_df, cases, "url", "host", "path", "rule", "verdict")
    assert_extra_columns_preserved(records(classified_df))


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    url = "http://a.test/" + "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    labelled_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [(url, True), ("http://a.test/", False), (None, False)] * 9,
    )
    classified_df = (
        classify_urls(labelled_df, mine_rules(labelled_df))
        .select("blocked", "verdict")
        .distinct()
    )
    assert_rows(classified_df, [(True, "block"), (False, "allow")])
    single_token_df = make_df(spark, LABELLED_SCHEMA, [("http://b.test/hh",)])
    assert_rows(
        classify_urls(single_token_df, mine_rules(labelled_df)), [("block",)], "verdict"
    )


def test_long_urls_differing_by_one_token_do_not_raise_min_support_or_warn(spark):
    """Every rule that meets the requested minimum support is found, without a warning."""
    words = [a + b for a in "abcdefgh" for b in "abcde"]
    rows = [
        ("http://a.test/" + "/".join(words[:n] + words[n + 1 :]), True)
        for n in range(40)
    ]
    labelled_df = make_df(
        spark, LABELLED_SCHEMA, rows + [("http://b.test/", False)] * 50
    )
    with warnings.catch_warnings(action="error", category=UserWarning):
        rules_df = mine_rules(
            labelled_df, MiningConfig(min_urls=21, max_combinations=5000)
        )
    expected = [(["host:b"], "allow", 1.0), (["host:a"], "block", 1.0)]
    expected += [([f"path:{word}"], "block", 1.0) for word in words]
    assert_rows(rules_df, expected, "antecedent", "verdict", "confidence")


def test_rules_match_brute_force_when_max_combinations_is_exceeded(spark):
    rng, rows, baskets = random.Random(4), [], []
    for _ in range(120):
        words = sorted(rng.sample("abcdef", rng.randint(2, 4)))
        blocked = rng.random() < (0.95 if {"a", "b", "c"} <= set(words) else 0.25)
        rows.append((f"https://test/{'/'.join(words)}", blocked))
        tokens = ["host:test", *(f"path:{word}" for word in words)]
        baskets.append((tokens, "block" if blocked else "allow"))
    expected = reference_rules(baskets, least=3, min_confidence=0.6)
    assert {1, 2, 3} <= {len(rule[3]) for rule in expected}
    rules_df = mine_rules(
        make_df(spark, LABELLED_SCHEMA, rows),
        MiningConfig(min_confidence=0.6, max_combinations=9),
    )
    assert_rows(rules_df, expected, "confidence", "support", "verdict", "antecedent")


def test_handles_empty_input(spark):
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    assert classify_urls(empty_df, mine_rules(empty_df)).collect() == []
    classified_df = classify_urls(
        make_df(spark, LABELLED_SCHEMA, [("http://a.test/",)]), mine_rules(empty_df)
    )
    assert_rows(classified_df, [(None, "allow")], "rule", "verdict")


def test_query_matches_reference_sql_and_blocks_few_unlisted_urls(spark, sample_tables):
    result = queries.url_verdicts(spark, sample_tables)
    assert_matches_sql(result, sample_tables, queries_sql.LISTED_URL_RULES)
    verdict_counts = Counter(
        row.verdict for row in result.where("rule IS NULL").collect()
    )
    assert 0 < verdict_counts["block"] < 0.1 * verdict_counts.total()


def test_learns_multi_token_rules_from_provided_labels(spark, sample_tables, out):
    rng = random.Random(3)
    url_parts = [
        (rng.choice(["shop", "news"]), rng.choice(["free", "paid"])) for _ in range(400)
    ]
    rows = [
        (f"https://{host}.test/{path}/{n}", (host == "shop") == (path == "free"))
        for n, (host, path) in enumerate(url_parts)
    ]
    make_df(spark, LABELLED_SCHEMA, rows).write.parquet(out)
    metrics_df = queries.url_rule_quality(spark, sample_tables, labelled_urls=out)
    assert_rows(metrics_df, [(1.0, 1.0)], "precision", "recall")
