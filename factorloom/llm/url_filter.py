"""Allow or block URLs with listed rules and association rules, using only DataFrame functions.

A matching listed rule always takes precedence. For the remaining URLs, FP-growth mines labelled
URLs for token combinations that predict a verdict. Rules that meet the minimum support and
confidence use their rarest token as a join key, so a URL is only compared with rules keyed by one
of its tokens.

Each labelled URL is one basket, and neither basket size nor rule length is capped. FP-growth
enumerates every subset of a frequent basket, so long baskets are projected first: each token
becomes the context (conditional prefix) of the tokens after it. Dropping tokens implied by a
context, and not extending a context that already determines the verdict, loses no rules and quickly
shortens the baskets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    explode_outer,
    forall,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StructType

from factorloom.llm.corpus import null_to_empty
from factorloom.operators.joins import broadcast_if_small, join_lookup
from factorloom.sources.local import create_local_dataframe
from factorloom.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_URL_PARTS = ("host", "path", "query")
_MINED_RULES_SCHEMA = "key string, tokens array<string>, verdict string, confidence double, support double"


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for ``mine_rules``.

    A rule must hold for at least a ``min_support`` fraction of the labelled URLs and for at least
    ``min_count`` of them. Baskets are projected until none has more than ``basket_tokens`` tokens;
    this limit does not affect the mined rules.
    """

    min_support: float = 0.01
    min_count: int = 5
    min_confidence: float = 0.9
    basket_tokens: int = 12


def create_listed_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, host, path)`` tuples."""
    return create_local_dataframe(
        spark, rules, StructType.fromDDL("verdict string, host string, path string")
    )


def url_part(url: Column | str, part: str) -> Column:
    """Extract the ASCII-lowercased ``host``, the ``path`` or the ``query``; empty if no ``://``."""
    extracted = regexp_extract(
        null_to_empty(url), _URL_PATTERN, _URL_PARTS.index(part) + 1
    )
    return _lower_ascii(extracted) if part == "host" else extracted


def url_tokens(url: Column | str) -> Column:
    """Return a URL's distinct alphabetic tokens, prefixed by URL part, e.g. ``host:casino``."""

    def tokenize_part(part: str) -> Column:
        words = regexp_extract_all(_lower_ascii(url_part(url, part)), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(concat(*map(tokenize_part, _URL_PARTS)))


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    labelled_urls: DataFrame | None = None,
    config: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Return ``host``, ``path`` and ``verdict`` for each distinct ``page_id`` and ``url``.

    A listed rule matches URLs on its host or any subdomain whose path starts with the rule's path.
    The longest match is applied and reported in ``rule``; ties prefer the longer host, then
    ``block``. Otherwise the highest-confidence mined rule is applied and reported in ``mined_rule``
    and ``confidence``. Unmatched URLs, including nulls, are allowed.

    Rules are mined from ``labelled_urls``, which has ``url`` and ``verdict`` columns. By default
    the labels come from ``listed_rules``, so the mined rules generalize those to similar URLs.
    """
    classified = materialize(
        _apply_listed_rules(pages.select("page_id", "url"), listed_rules)
    )
    is_listed = col("rule").isNotNull()
    mined_rules = mine_rules(
        classified.filter(is_listed) if labelled_urls is None else labelled_urls, config
    )
    unlisted = _apply_mined_rules(
        classified.filter(~is_listed).select("page_id", "url"), mined_rules
    )
    verdicts = classified.filter(is_listed).unionByName(
        unlisted, allowMissingColumns=True
    )
    parts = (url_part("url", part).alias(part) for part in ("host", "path"))
    return verdicts.select(
        "page_id", "url", *parts, "rule", "verdict", "mined_rule", "confidence"
    )


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine and materialize association rules from ``tokens`` to a ``verdict``.

    Each rule has a ``confidence``, a ``support`` and a ``key``, which is its rarest token. A rule
    is dropped if one with a proper subset of its tokens has at least the same confidence. Rows
    whose verdict is neither ``allow`` nor ``block`` are ignored. The result is empty if there are
    too few labels.
    """
    urls = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK))
    basket_id = monotonically_increasing_id().alias("basket")
    urls = urls.select(basket_id, url_tokens("url").alias("tokens"), "verdict")
    urls, (n_urls,) = materialize_with_metrics(urls, count("*"))
    min_count = max(
        1, config.min_count, math.ceil(round(config.min_support * n_urls, 9))
    )
    levels = _iter_projected_baskets(urls, min_count, config.basket_tokens)
    baskets, (n_baskets,) = materialize_with_metrics(
        reduce(DataFrame.union, levels), count("*")
    )
    if not n_baskets:
        return create_local_dataframe(
            labelled_urls.sparkSession, [], StructType.fromDDL(_MINED_RULES_SCHEMA)
        )

    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / n_baskets).fit(baskets).freqItemsets
    )
    has_token = exists(
        "items", lambda item: ~substring_index(item, " ", -1).isin(ALLOW, BLOCK)
    )
    tokens = array_sort(array_distinct(split(array_join("items", " "), " ")))
    itemsets = materialize(
        itemsets.filter(has_token).select(tokens.alias("tokens"), "freq")
    )

    verdicts = array(lit(ALLOW), lit(BLOCK))
    verdict_counts = itemsets.select(
        array_except("tokens", verdicts).alias("tokens"),
        explode(array_intersect("tokens", verdicts)).alias("verdict"),
        col("freq").alias("hits"),
    )
    rules = verdict_counts.join(itemsets, "tokens").select(
        "tokens",
        "verdict",
        (col("hits") / col("freq")).alias("confidence"),
        (col("hits") / n_urls).alias("support"),
    )
    rules = _key_by_rarest_token(
        rules.filter(col("confidence") >= config.min_confidence), itemsets
    )
    return materialize(_drop_redundant_rules(rules))


def _iter_projected_baskets(
    urls: DataFrame, min_count: int, max_tokens: int
) -> Iterator[DataFrame]:
    """Yield the short baskets at each projection level, with ``items`` prefixed by their context.

    A token that determines the verdict by itself, or that becomes a context, gets its own basket.
    """
    basket_keys = ["context", "basket", "verdict"]
    context = col("context")
    urls = urls.withColumns({"context": lit(""), "n_urls": lit(None).cast("long")})
    while True:
        extensions = materialize(_find_candidate_extensions(urls, min_count))
        long_baskets = (
            extensions.filter("NOT decides")
            .groupBy(*basket_keys)
            .count()
            .filter(col("count") > max_tokens)
        )
        oversized = long_baskets.select(
            context, lit(True).alias("is_crowded")
        ).distinct()
        oversized, (n_oversized,) = materialize_with_metrics(oversized, count("*"))
        extensions = extensions.join(
            broadcast_if_small(oversized, n_oversized), "context", "left"
        )

        singleton_key = when(col("decides") | col("is_crowded"), col("token"))
        tokens = collect_list(concat(context, "token"))
        verdict = concat(context, "verdict")
        items = array_append(tokens, verdict).alias("items")
        yield extensions.groupBy(*basket_keys, singleton_key).agg(items).select("items")
        if not n_oversized:
            return

        rarest_first = sort_array(collect_list(struct("n", "token"))).alias("ordered")
        sorted_baskets = (
            extensions.filter("is_crowded AND NOT decides")
            .groupBy(*basket_keys)
            .agg(rarest_first)
        )
        urls = sorted_baskets.select(
            "*", posexplode("ordered").alias("place", "use")
        ).select(
            concat(context, "use.token", lit(" ")).alias("context"),
            *basket_keys[1:],
            col("use.n").alias("n_urls"),
            F.slice("ordered.token", col("place") + 2, size("ordered")).alias("tokens"),
        )


def _find_candidate_extensions(urls: DataFrame, min_count: int) -> DataFrame:
    """Return token occurrences that could extend their context to a rule, with their count ``n``.

    A candidate is frequent for a verdict but does not appear in all ``n_urls`` URLs of the context.
    ``decides`` is true if it occurs with only one verdict in that context.
    """
    occurrences = urls.withColumn("token", explode("tokens")).drop("tokens")
    n_blocked, n_allowed = (
        count_if(col("verdict") == verdict) for verdict in (BLOCK, ALLOW)
    )
    token_stats = occurrences.groupBy("context", "n_urls", "token").agg(
        count("*").alias("n"),
        greatest(n_blocked, n_allowed).alias("hits"),
        (least(n_blocked, n_allowed) == 0).alias("decides"),
    )
    candidates = token_stats.filter(
        (col("hits") >= min_count) & ~col("n").eqNullSafe(col("n_urls"))
    )
    return join_lookup(
        occurrences, candidates.drop("n_urls", "hits"), ["context", "token"]
    )


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _apply_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``verdict`` by joining on the host and each of its parent domains."""
    rules = listed_rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & col("host").isNotNull()
    )
    rules = rules.select(
        _lower_ascii("host").alias("domain"),
        null_to_empty("path").alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    host = url_part("url", "host")
    domains = array(
        *(substring_index(host, ".", -depth) for depth in range(1, max_depth + 1))
    )
    probes = urls.withColumn("probe", explode(array_distinct(domains)))
    join_condition = (col("probe") == col("domain")) & url_part(
        "url", "path"
    ).startswith(col("prefix"))
    rule = concat("domain", "prefix").alias("rule")
    best_rule = F.max(struct(length(rule), length("domain"), "verdict", rule)).alias(
        "best"
    )
    matches = (
        probes.join(broadcast_if_small(rules), join_condition, "left")
        .groupBy(*urls.columns)
        .agg(best_rule)
    )
    return matches.select(*urls.columns, "best.rule", "best.verdict")


def _apply_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``verdict``, ``mined_rule`` and ``confidence`` by joining on each URL token."""
    probes = urls.withColumn("own", url_tokens("url")).withColumn(
        "probe", explode_outer("own")
    )
    join_condition = (col("probe") == col("key")) & _is_subset("tokens", "own")
    best_rule = F.max(struct("confidence", "support", "verdict", "tokens")).alias(
        "best"
    )
    matches = (
        probes.join(broadcast_if_small(rules), join_condition, "left")
        .groupBy(*urls.columns)
        .agg(best_rule)
    )
    return matches.select(
        *urls.columns,
        coalesce("best.verdict", lit(ALLOW)).alias("verdict"),
        array_join("best.tokens", " & ").alias("mined_rule"),
        "best.confidence",
    )


def _key_by_rarest_token(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    token_counts = itemsets.filter(size("tokens") == 1).select(
        explode("tokens").alias("key"), "freq"
    )
    candidates = rules.withColumn("key", explode("tokens")).join(token_counts, "key")
    rarest_token = F.min(struct("freq", "key"))["key"].alias("key")
    return (
        candidates.groupBy(*rules.columns)
        .agg(rarest_token)
        .select("key", *rules.columns)
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    general_rules = rules.select(
        *(col(name).alias(f"wider_{name}") for name in rules.columns)
    )
    is_subsumed = (
        (col("probe") == col("wider_key"))
        & (col("verdict") == col("wider_verdict"))
        & (col("confidence") <= col("wider_confidence"))
        & (size("wider_tokens") < size("tokens"))
        & _is_subset("wider_tokens", "tokens")
    )
    redundant = rules.withColumn("probe", explode("tokens")).join(
        general_rules, is_subsumed, "left_semi"
    )
    return rules.join(redundant, ["tokens", "verdict"], "left_anti").select(
        *rules.columns
    )


def _is_subset(subset_col: str, superset_col: str) -> Column:
    return forall(subset_col, lambda token: array_contains(superset_col, token))
