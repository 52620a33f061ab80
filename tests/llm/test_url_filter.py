"""Tests for allow/block list precedence and rule mining from labels. All URLs are synthetic."""

from itertools import combinations
from random import Random

import pytest

from firstrung.llm.queries import classify_page_urls
from firstrung.llm.url_filter import ALLOW, BLOCK, ListedRule, classify_urls
from firstrung.llm.url_rules import mine_rules, url_tokens
from tests.llm.corpus import table
from tests.results import collect_sorted_rows

WORDS = ["free", "pills", "news", "sport", "books"]


def is_spam(url: str) -> bool:
    return "casino" in url or ("free" in url and "pills" in url)


def generate_urls(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    sites = rng.choices(["casino", "daily", "shop", "club"], k=count)
    paths = ("-".join(rng.sample(WORDS, 2)) for _ in sites)
    return [
        f"http://{site}.example/{next(paths)}/{seed}x{n}"
        for n, site in enumerate(sites)
    ]


@pytest.fixture(scope="module")
def examples(spark):
    noisy_rows = [
        (url, is_spam(url) != (n % 20 == 0))
        for n, url in enumerate(generate_urls(0, 1_000))
    ]
    edge_case_rows = [
        (None, True),
        ("http://daily.example/", None),
        *[("http://one/", True)] * 500,
    ]
    return table(spark, "url string, is_bad boolean", noisy_rows + edge_case_rows)


@pytest.fixture(scope="module")
def rules(examples):
    return mine_rules(examples)


def test_longest_matching_listed_rule_takes_precedence(spark, corpus):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", ALLOW),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        ("http://com/de/", "com", "/de/", "com/de/", BLOCK),
        (
            "x://É.COM/fr/http://a.com/de/\n",
            "É.com",
            "/fr/http://a.com/de/\n",
            "com/fr/",
            ALLOW,
        ),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, ALLOW),
        (
            "://a.com/de/" + "x/" * 100_000,
            "a.com",
            "/de/" + "x/" * 100_000,
            "com/de/",
            BLOCK,
        ),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    classified_df = classify_page_urls(
        spark, corpus(pages=[(n, case[0]) for n, case in enumerate(cases)])
    )
    rows = collect_sorted_rows(
        classified_df, "page_id", "url", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in rows] == cases


def test_mined_rules_match_minimal_brute_force_itemsets(examples, rules):
    labelled_rows = collect_sorted_rows(
        examples.dropna().distinct().withColumn("url", url_tokens("url"))
    )
    items = [f"path:{word}" for word in WORDS] + [
        "host:casino.example",
        "host:shop.example",
    ]
    expected = []
    for itemset in (
        set(subset) for size in (1, 2, 3) for subset in combinations(items, size)
    ):
        labels = [is_bad for tokens, is_bad in labelled_rows if itemset <= set(tokens)]
        is_redundant = any(set(tokens) < itemset for tokens, _, _ in expected)
        if sum(labels) >= max(10, 0.8 * len(labels)) and not is_redundant:
            expected.append((sorted(itemset), sum(labels), sum(labels) / len(labels)))
    assert collect_sorted_rows(rules, "tokens", "support", "confidence") == sorted(
        expected
    )
    assert collect_sorted_rows(rules, "tokens") == [
        (["host:casino.example"],),
        (["path:free", "path:pills"],),
    ]


def test_classifies_unseen_urls_with_allowlist_override(spark, rules):
    urls = generate_urls(1, 300)
    allowlist = [ListedRule(ALLOW, "club.example")]
    classified_df = classify_urls(
        table(spark, "url string", list(zip(urls))), rules, allowlist
    )
    expected = [
        (url, BLOCK if is_spam(url) and "club" not in url else ALLOW) for url in urls
    ]
    assert collect_sorted_rows(classified_df, "url", "verdict") == sorted(expected)


def test_always_co_occurring_tokens_trigger_rule_individually(spark, rules):
    pages_df = table(
        spark,
        "url string",
        [("http://casino.example/",), ("http://m.casino.example/",)],
    )
    known, unseen = collect_sorted_rows(
        classify_urls(pages_df, rules), "verdict", "mined_rule", "confidence"
    )
    assert known == unseen and unseen[:2] == (BLOCK, "site:casino")


def test_verdicts_match_brute_force_for_all_token_combinations(spark):
    paths = [("a/b/x/y", True), ("a/b", False), ("x/y", False)]
    labelled_rows = [
        (f"://h/{path}#{n}", is_bad) for path, is_bad in paths for n in range(12)
    ]
    rules_df = mine_rules(table(spark, "url string, is_bad boolean", labelled_rows))

    def get_expected_verdict(words: tuple[str, ...]) -> str:
        labels = [
            is_bad for path, is_bad in paths if set(words) <= set(path.split("/"))
        ]
        return BLOCK if sum(labels) >= 0.8 * len(labels) else ALLOW

    itemsets = [words for size in range(5) for words in combinations("abxy", size)]
    expected = sorted(
        (f"://other/{'/'.join(words)}", get_expected_verdict(words))
        for words in itemsets
    )
    classified_df = classify_urls(table(spark, "url string", expected), rules_df)
    assert collect_sorted_rows(classified_df, "url", "verdict") == expected


def test_joins_labels_by_page_id_when_urls_share_many_tokens(spark, corpus):
    long_path = "/".join(f"step{n}" for n in range(60))
    pages = [
        (n, f"http://{('good', 'bad')[n % 2]}.example/{long_path}/{n}")
        for n in range(60)
    ]
    labels = [(n, 0, None) if n % 4 == 1 else (n, 1, n % 2) for n in range(40)] + [
        (40, None, None)
    ]
    classified_df = classify_page_urls(spark, corpus(pages=pages, labels=labels))
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == [
        (n, (ALLOW, BLOCK)[n % 2]) for n in range(60)
    ]


def test_handles_duplicate_rows_and_column_name_conflicts(spark, rules):
    page = ("http://casino.example/", 1, 2, 3)
    pages_df = table(
        spark, "url string, verdict int, finding int, held int", [page] * 2
    )
    classified_df = classify_urls(pages_df, rules)
    assert (
        collect_sorted_rows(classified_df, "url", "verdict", "finding", "held")
        == [(page[0], BLOCK, 2, 3)] * 2
    )


def test_empty_input_returns_no_rows(spark, corpus):
    assert collect_sorted_rows(classify_page_urls(spark, corpus())) == []
