"""Test URL verdicts against brute-force rule matching. The sites are made up for the test."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from factorloom.llm.jobs import URL_RULES, url_verdicts
from factorloom.llm.url_filter import (
    MiningConfig,
    classify_urls,
    create_listed_rules,
    mine_rules,
)
from tests.llm.support import collect_by_id, generate_text, with_clashing_columns
from tests.support import frame

PAGES = "page_id long, url string"
LABELS = "url string, verdict string"


def run_url_filter(
    spark, urls: list[str | None], rules=URL_RULES, labels: list[tuple] | None = None
):
    pages_df = with_clashing_columns(frame(spark, list(enumerate(urls)), PAGES))
    return classify_urls(
        pages_df,
        create_listed_rules(spark, rules),
        labels and frame(spark, labels, LABELS),
    )


def listed_verdict(url: str) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in URL_RULES
        if f".{host.lower()}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host.lower(),
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_longest_matching_listed_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://É.com/de": ("É.com", "/de", None, "allow"),
        "http://a.org?to=http://b.com/de/": ("a.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_url_filter(spark, list(expected))
    assert collect_by_id(result_df, "host", "path", "rule", "verdict") == list(
        expected.values()
    )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        ("block", "b", "/xy"),
        ("allow", "a.b", "/"),
        ("allow", "c", "/"),
        ("block", "c", "/"),
    ]
    rules += [(None, "c", "/long"), ("block", None, "/"), ("block", "d", None)]
    result_df = run_url_filter(spark, ["x://a.b/xy", "x://c/long", "x://d"], rules)
    assert collect_by_id(result_df, "rule", "verdict") == [
        ("a.b/", "allow"),
        ("c/", "block"),
        ("d", "block"),
    ]


def mine_reference_rules(
    baskets: list[set[str]], verdicts: list[str], least: int
) -> dict:
    """Return each rule's confidence and support, using level-wise (Apriori) itemset mining.

    An itemset is pruned if it matches the same URLs with one of its tokens removed.
    """
    urls_by_itemset, level = {frozenset(): set(range(len(baskets)))}, [()]
    urls_by_token = {
        t: {n for n, b in enumerate(baskets) if t in b} for t in set().union(*baskets)
    }
    while level:
        candidates = [
            (*itemset, t)
            for itemset in level
            for t in urls_by_token
            if not itemset or t > itemset[-1]
        ]
        level = []
        for tokens in candidates:
            urls = urls_by_itemset[frozenset(tokens[:-1])] & urls_by_token[tokens[-1]]
            subsets = map(frozenset, combinations(tokens, len(tokens) - 1))
            is_minimal = len(tokens) == 1 or all(
                urls_by_itemset.get(subset, urls) != urls for subset in subsets
            )
            if len(urls) >= least and is_minimal:
                urls_by_itemset[frozenset(tokens)] = urls
                level.append(tokens)
    strong_rules = {
        (tokens, verdict): (count / len(urls), count / len(baskets))
        for tokens, urls in urls_by_itemset.items()
        for verdict, count in Counter(verdicts[url] for url in urls).items()
        if tokens and count >= least and count / len(urls) >= 0.9
    }
    return {
        (tokens, verdict): metrics
        for (tokens, verdict), metrics in strong_rules.items()
        if not any(
            t < tokens and v == verdict and m[0] >= metrics[0]
            for (t, v), m in strong_rules.items()
        )
    }


def short_path(dice: random.Random) -> tuple[list[str], bool]:
    words = dice.sample("abcdefg", dice.randint(1, 5))
    return words, {"a", "b"} <= {*words} or dice.random() < 0.08


def long_path(dice: random.Random) -> tuple[list[str], bool]:
    """Generate a 30-token path, blocked only if it has four specific tokens, two at each end."""
    signal_tokens = [word if dice.random() < 0.7 else word * 2 for word in "abcd"]
    site = dice.choice(["north", "south"])
    filler = [site + letter for letter in "abcdefghijklmnopqrst"]
    filler += ["".join(dice.choices("uvwxyz", k=9)) for _ in range(6)]
    return [*signal_tokens[:2], *filler, *signal_tokens[2:]], signal_tokens == list(
        "abcd"
    )


def hot_path(dice: random.Random) -> tuple[list[str], bool]:
    """Generate skewed paths: a third are identical, with 30 tokens that the rest sample from."""
    words = [first + second for first in "abcde" for second in "uvwxyz"]
    return (
        (words, True)
        if dice.random() < 1 / 3
        else (dice.sample(words, 2) + ["fine"], False)
    )


@pytest.mark.parametrize(
    ("path", "basket_tokens"),
    [(short_path, 12), (short_path, 2), (long_path, 12), (hot_path, 12)],
)
def test_mined_rules_match_reference(spark, path, basket_tokens):
    rng = random.Random(0)
    paths, is_blocked = zip(*(path(rng) for _ in range(400)))
    verdicts = ["block" if blocked else "allow" for blocked in is_blocked]
    expected = mine_reference_rules(
        [{f"path:{word}" for word in words} for words in paths], verdicts, 20
    )
    assert {"allow", "block"} == {verdict for _, verdict in expected}

    labels = [
        (f"x:///{'/'.join(words)}", verdict) for words, verdict in zip(paths, verdicts)
    ]
    config = MiningConfig(min_support=0.05, basket_tokens=basket_tokens)
    rules_df = mine_rules(frame(spark, [*labels, ("x:///a", None)], LABELS), config)
    actual = [
        ((frozenset(r.tokens), r.verdict), (r.confidence, r.support))
        for r in rules_df.collect()
    ]
    assert dict(actual) == expected and len(actual) == len(expected)


def test_always_cooccurring_tokens_produce_separate_rules(spark):
    verdict_by_path = {
        "free/gratis/spins": "block",
        "free/gratis": "allow",
        "spins": "allow",
    }
    rules_df = mine_rules(
        frame(spark, [(f"x:///{p}", v) for p, v in verdict_by_path.items()] * 6, LABELS)
    )
    assert sorted(rule.tokens for rule in rules_df.collect()) == [
        ["path:free", "path:spins"],
        ["path:gratis", "path:spins"],
    ]


def test_mined_verdicts_match_brute_force_reference(spark, corpus):
    def tokenize_url(url: str) -> set[str]:
        parts = re.search("://([^/?#]*)([^?#]*)([^#]*)", url.lower()).groups()
        named_parts = zip(("host", "path", "query"), parts)
        return {
            f"{name}:{word}"
            for name, part in named_parts
            for word in re.findall(r"[^\W\d_]+", part)
        }

    urls = collect_by_id(corpus.pages(), "url")
    labelled = [
        (tokenize_url(url), listed_verdict(url)[3])
        for url in urls
        if listed_verdict(url)[3]
    ]
    rules = mine_reference_rules(*zip(*labelled), least=5)

    def get_expected_verdict(url: str) -> str:
        matching_rules = [
            (*metrics, verdict)
            for (antecedent, verdict), metrics in rules.items()
            if antecedent <= tokenize_url(url)
        ]
        return listed_verdict(url)[3] or max(matching_rules, default=["allow"])[-1]

    assert any(
        get_expected_verdict(url) == "block" and not listed_verdict(url)[3]
        for url in urls
    )
    assert collect_by_id(url_verdicts(spark, corpus.folder), "verdict") == list(
        map(get_expected_verdict, urls)
    )


def test_blocks_token_combination_but_not_individual_tokens(spark):
    verdict_by_path = {
        "free/spins": "block",
        "free/recipes": "allow",
        "physics/spins": "allow",
    }
    labels = [
        (f"http://{n}/{path}", verdict)
        for path, verdict in verdict_by_path.items()
        for n in range(10)
    ]
    urls = [
        "http://new.net/spins-for-free",
        "http://new.net/free",
        "http://a.org/free/spins",
    ]
    assert collect_by_id(
        run_url_filter(spark, urls, labels=labels), "verdict", "mined_rule"
    ) == [
        ("block", "path:free & path:spins"),
        ("allow", None),
        ("allow", None),
    ]


def test_long_repeated_url_is_mined_and_matched_without_truncation(spark):
    path = generate_text(0, 100).replace(" ", "/")
    labels = [(f"x:///{path}/jackpot", "block")] * 6 + [(None, "allow")] * 6
    result_df = run_url_filter(spark, [f"x:///{'q/' * 50_000}jackpot"], labels=labels)
    assert collect_by_id(result_df, "verdict") == ["block"]


def test_report_applies_listed_rules_without_python_udfs(spark, corpus, capsys):
    report = url_verdicts(spark, corpus.folder)
    rows = collect_by_id(report, "host", "path", "rule", "verdict")
    actual = [
        (host, path, rule, rule and verdict) for host, path, rule, verdict in rows
    ]
    assert actual == list(map(listed_verdict, collect_by_id(corpus.pages(), "url")))
    assert {verdict for *_, verdict in rows} == {"allow", "block"}
    report.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_deduplicates_rows_and_handles_empty_tables(spark):
    pages_df = frame(spark, [(None, "x://com/de/"), (1, "x://a"), (1, "x://a")], PAGES)
    assert collect_by_id(
        classify_urls(pages_df, create_listed_rules(spark, URL_RULES)), "verdict"
    ) == ["block", "allow"]
    assert collect_by_id(
        run_url_filter(spark, ["x://com/de/"], rules=[]), "verdict"
    ) == ["allow"]
    assert run_url_filter(spark, []).isEmpty()
