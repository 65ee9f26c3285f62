"""URL filtering with explicit allow/block rules and association rules mined from labelled URLs.

Each URL is treated as a basket of tokens. Spark's FP-growth finds the itemsets that predict a
verdict with enough support and confidence, and a URL gets the verdict of the best matching rule
(classification based on associations, Liu et al. 1998). Listed rules override mined rules.

FP-growth enumerates every frequent itemset: ``2 ** n`` for one frequent URL with ``n`` tokens. To
limit this, tokens that occur in exactly the same labelled URLs are merged into one item, and any of
them matches that item in a rule. If there are still too many itemsets, mining falls back to a
level-wise search that prunes candidates that can only yield redundant rules. Both strategies
produce the same rules.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import restore_columns, named, set_aside
from tidemark.operators.joins import Lookup, shuffle_partitions
from tidemark.sources.files import empty_dataframe
from tidemark.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = """
    antecedent array<string>, verdict string, confidence double, support double, entry string,
    stand_ins map<string, array<string>>"""

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class ListedRule(NamedTuple):
    """An allow/block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining."""

    min_support: float = 0.002
    """Minimum fraction of labelled URLs that must have a rule's tokens and its verdict."""
    min_urls: int = 3
    """Minimum number of such URLs, regardless of the dataset size."""
    min_confidence: float = 0.95
    max_combinations: int = 2_000_000
    """Frequent itemset count above which mining goes level-wise. Does not affect the rules."""


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty without ``://``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Tokenize a URL into sorted, distinct letter runs prefixed by URL part: ``host:casino``."""

    def tokenize_part(group_index: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_index)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    part_tokens = [
        tokenize_part(i, part) for i, part in enumerate(["host", "path", "query"], 1)
    ]
    return F.sort_array(F.array_distinct(F.concat(*part_tokens)))


def mine_rules(
    labelled_df: DataFrame,
    config: MiningConfig = MiningConfig(),
    url_col: str = "url",
    label_col: str = "blocked",
) -> DataFrame:
    """Mine association rules from URLs with a boolean label, returned as :data:`RULES_SCHEMA`.

    A rule is pruned if a proper subset of its tokens gives the same verdict with at least the same
    confidence. ``entry`` is the rule's rarest token and its key in the inverted index. Neither URL
    length nor rule length is capped, and support and confidence are exact. Rows with a null label
    are dropped, duplicate rows each count, and empty input yields no rules.
    """
    verdict = F.when(named(label_col), BLOCK).when(~named(label_col), ALLOW)
    baskets = labelled_df.select(
        url_tokens(named(url_col)).alias("tokens"), verdict.alias("verdict")
    )
    baskets = baskets.dropna().withColumn("basket", F.monotonically_increasing_id())
    baskets, (n_urls,) = materialize_with_metrics(baskets, F.count("*"))
    if (n_urls or 0) < max(config.min_urls, 1):
        return empty_dataframe(labelled_df.sparkSession, RULES_SCHEMA)
    min_count = max(math.ceil(config.min_support * n_urls), config.min_urls)

    occurrences = baskets.select("basket", F.explode("tokens").alias("token"))
    item_lookup = Lookup.of(_group_equivalent_tokens(occurrences, min_count), ["token"])
    basket_items = item_lookup.onto(occurrences, "left_semi").union(
        baskets.select("basket", "verdict")
    )
    basket_items = materialize(
        basket_items.groupBy("basket").agg(F.collect_list("token").alias("items"))
    )
    itemsets = _mine_frequent_itemsets(
        basket_items, n_urls, min_count, config.max_combinations
    )
    rules = _prune_redundant_rules(
        _derive_confident_rules(itemsets, config.min_confidence)
    )
    rule_tokens = item_lookup.onto(rules.withColumn("token", F.explode("antecedent")))
    support = (F.col("freq") / n_urls).alias("support")
    return materialize(
        rule_tokens.groupBy("antecedent", "verdict", "confidence", support).agg(
            F.expr("min(struct(urls, token)).token AS entry"),
            F.expr(
                "map_from_entries(collect_list(struct(token, stand_ins))) AS stand_ins"
            ),
        )
    )


def evaluate_on_holdout(
    labelled_df: DataFrame,
    config: MiningConfig = MiningConfig(),
    url_col: str = "url",
    label_col: str = "blocked",
) -> DataFrame:
    """Mine rules on 80% of the URLs and return one row of blocking metrics for the other 20%.

    ``precision`` is null if no URL is blocked, and ``recall`` if none is labelled as blocked.
    """
    urls = labelled_df.select(named(url_col), named(label_col)).toDF("url", "blocked")
    is_holdout = F.pmod(F.xxhash64("url"), 5) == 0
    rules = mine_rules(urls.where(~is_holdout), config)
    classified_df = classify_urls(
        urls.where(is_holdout & F.isnotnull("blocked")), rules
    )
    predicted_block = F.col("verdict") == BLOCK
    true_positives = F.count_if(predicted_block & F.col("blocked"))
    return classified_df.agg(
        F.count("*").alias("n_urls"),
        F.count_if("blocked").alias("n_unwanted"),
        F.try_divide(true_positives, F.count_if(predicted_block)).alias("precision"),
        F.try_divide(true_positives, F.count_if("blocked")).alias("recall"),
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    listed_rules: Sequence[ListedRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, ``verdict`` and matching rules.

    ``rule`` is the host and path of the longest matching listed rule, and takes precedence.
    Otherwise the verdict comes from ``mined_rule``, the antecedent of the matching rule with the
    highest ``confidence``, then support. Ties resolve to block. URLs that match no rule are
    allowed, as are null or empty URLs and those without ``://``. Long URLs are not truncated,
    duplicate rows get the same result, and empty input yields empty output. Listed rules are
    inlined in the query plan, so use a few hundred at most. Other columns are preserved unless
    their name collides with an output column.
    """
    urls = set_aside(
        pages,
        host=extract_host(named(url_col)),
        path=extract_path(named(url_col)),
        tokens=url_tokens(named(url_col)),
    )
    rank_key = F.struct("confidence", "support", "verdict", "antecedent")
    matches = _match_rules(urls.select("tokens").distinct(), mined_rules)
    best_matches = Lookup.of(
        matches.groupBy("tokens").agg(F.max(rank_key).alias("mined")), ["tokens"]
    )
    classified_df = best_matches.onto(urls).withColumn(
        "listed", _longest_listed_match(listed_rules)
    )
    return restore_columns(
        classified_df,
        "host",
        "path",
        rule=F.col("listed.rule"),
        verdict=F.coalesce("listed.verdict", "mined.verdict", F.lit(ALLOW)),
        mined_rule=F.col("mined.antecedent"),
        confidence=F.col("mined.confidence"),
    )


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _group_equivalent_tokens(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Group frequent tokens that occur in exactly the same baskets under their minimum token."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (0, 1)]
    return (
        occurrences.groupBy("token")
        .agg(F.count("*").alias("urls"), F.array(*hashes).alias("baskets"))
        .where(F.col("urls") >= min_count)
        .groupBy("urls", "baskets")
        .agg(F.min("token").alias("token"), F.collect_set("token").alias("stand_ins"))
        .drop("baskets")
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, n_urls: int, min_count: int, max_itemsets: int
) -> DataFrame:
    """Return ``items`` and ``freq`` for candidate itemsets in at least ``min_count`` baskets."""
    fp_growth = FPGrowth(minSupport=min((min_count - 0.5) / n_urls, 1.0))
    fp_growth.setNumPartitions(shuffle_partitions(baskets.sparkSession))
    itemsets = fp_growth.fit(baskets).freqItemsets.where(F.col("freq") >= min_count)
    # Itemsets are generated lazily, so the limit bounds how many each task produces for this check.
    if itemsets.limit(max_itemsets + 1).count() <= max_itemsets:
        return materialize(itemsets)
    return _mine_itemsets_levelwise(baskets, min_count)


def _mine_itemsets_levelwise(baskets: DataFrame, min_count: int) -> DataFrame:
    """Mine itemsets level by level, only for rules in which every token excludes a counterexample.

    Removing a token that excludes none cannot lower the confidence of a rule or its extensions.
    """
    verdicts = F.lit([ALLOW, BLOCK])
    rule_keys = ["antecedent", "verdict"]
    basket_counts = baskets.groupBy(
        F.sort_array(F.array_except("items", verdicts)).alias("rest"),
        F.array_intersect("items", verdicts)[0].alias("label"),
    ).count()
    empty_antecedent = F.array().cast("array<string>").alias("antecedent")
    projected = basket_counts.select(
        "*", empty_antecedent, F.explode(verdicts).alias("verdict")
    )
    count_exprs = [
        F.expr("sum(if(label = verdict, count, 0)) AS freq"),
        F.expr("sum(if(label = verdict, 0, count)) AS against"),
    ]
    subsets_expr = F.expr(
        "explode(transform(tokens, token -> array_remove(tokens, token)))"
    )
    frontier = materialize(projected.groupBy(*rule_keys).agg(*count_exprs))
    all_rules = empty_dataframe(baskets.sparkSession, frontier.schema)
    while not frontier.isEmpty():
        parent_lookup = Lookup.of(
            frontier.selectExpr(*rule_keys, "against AS before"), rule_keys
        )
        projected = materialize(parent_lookup.onto(projected, "left_semi"))
        projected = projected.selectExpr(
            "*", "posexplode(rest) AS (place, token)"
        ).selectExpr(
            "slice(rest, place + 2, size(rest)) AS rest",
            "label",
            "count",
            "array_append(antecedent, token) AS antecedent",
            "verdict",
        )
        candidates = materialize(
            projected.groupBy(*rule_keys)
            .agg(*count_exprs)
            .where(F.col("freq") >= min_count)
        )
        candidates = candidates.withColumnRenamed("antecedent", "tokens").withColumn(
            "antecedent", subsets_expr
        )
        level_rules = materialize(
            parent_lookup.onto(candidates, "inner")
            .where("against < before OR size(tokens) = 1")
            .groupBy(F.col("tokens").alias("antecedent"), "verdict", "freq", "against")
            .count()
            .where("count = size(antecedent)")
            .drop("count")
        )
        all_rules = all_rules.union(level_rules)
        frontier = level_rules.where("against > 0")
    totals = all_rules.selectExpr(
        "antecedent AS items", "freq + against AS freq"
    ).distinct()
    return materialize(
        totals.union(all_rules.selectExpr("array_append(antecedent, verdict)", "freq"))
    )


def _derive_confident_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Derive the rules from tokens to a verdict that meet ``min_confidence``."""
    verdicts = F.lit([ALLOW, BLOCK])
    split_itemsets = itemsets.select(
        F.sort_array(F.array_except("items", verdicts)).alias("antecedent"),
        F.get(F.array_intersect("items", verdicts), 0).alias("verdict"),
        "freq",
    )
    totals = split_itemsets.where("verdict IS NULL").selectExpr(
        "antecedent", "freq AS total"
    )
    rules = (
        split_itemsets.dropna()
        .join(totals, "antecedent")
        .selectExpr("*", "freq / total AS confidence")
    )
    return materialize(rules.where(F.col("confidence") >= min_confidence))


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Keep only rules with higher confidence than every more general rule for the same verdict.

    The first pass checks subsets with one token removed, which catches most redundant rules.
    """
    rule_keys = ["antecedent", "verdict"]
    subsets_sql = "explode(transform(tokens, token -> array_remove(tokens, token)))"
    candidates = rules.selectExpr(
        "antecedent AS tokens", "verdict", "confidence AS own"
    )
    redundant = candidates.withColumn("antecedent", F.expr(subsets_sql)).join(
        rules, rule_keys
    )
    redundant = (
        redundant.where("confidence >= own")
        .select("tokens", "verdict")
        .toDF(*rule_keys)
    )
    remaining = materialize(rules.join(redundant, rule_keys, "left_anti"))

    probes = remaining.selectExpr(
        "antecedent AS tokens", "struct(verdict, confidence) AS own"
    )
    indexed_rules = remaining.selectExpr(
        "*", "antecedent[0] AS entry", "map('', array('')) AS stand_ins"
    )
    redundant = _match_rules(probes, indexed_rules).where(
        "size(antecedent) < size(tokens) AND verdict = own.verdict AND confidence >= own.confidence"
    )
    return remaining.join(
        redundant.select("tokens", "verdict").toDF(*rule_keys), rule_keys, "left_anti"
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to the rules it satisfies, using the rule's entry token as the join key."""
    equivalents_sql = "ifnull(stand_ins[{0}], array({0}))"
    inverted_index = rules.withColumn(
        "entry", F.expr(f"explode({equivalents_sql.format('entry')})")
    )
    probes = baskets.withColumn("entry", F.explode("tokens"))
    candidates = Lookup.of(inverted_index, ["entry"]).onto(probes, "inner")
    has_token_sql = f"arrays_overlap(tokens, {equivalents_sql.format('token')})"
    return candidates.where(f"forall(antecedent, token -> {has_token_sql})")


def _longest_listed_match(listed_rules: Sequence[ListedRule]) -> Column:
    sorted_rules = sorted(
        listed_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK),
    )
    dotted_host = F.concat(F.lit("."), "host")
    cases = [
        F.when(
            dotted_host.endswith(f".{host}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted_rules
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))
