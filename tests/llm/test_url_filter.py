import re
from collections import Counter
from itertools import product

import pytest

from rollbook.llm.queries import URL_RULES, url_verdicts
from rollbook.llm.url_filter import ALLOW, BLOCK, TreeSettings, UrlRule, classify_urls
from tests.llm.corpus import (
    lower_ascii,
    generate_text,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import collect_multiset, make_df

EDGE_CASE_URLS = [
    *(
        None,
        None,
        "",
        "no scheme/en/",
        "://",
        "http://com",
        "http://com/",
        "http://sitcom/",
        "x://?a://b.com/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/a",
        "http://m.example.com/en/a?b#c",
        "http://example.com/EN/",
        "http://ÄB.net/es/\nx",
    ),
    *(
        "http://badexample.com/en/",
        "http://a.net/es",
        "http://a.net:80/es/",
        "http://a.net#/es/",
        "http://a.net//es/",
    ),
    "http://trap.org" + "/a" * 20_000,
]


def compute_expected_rule_match(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = lower_ascii(host)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_match = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return (
        host,
        path,
        longest_match and longest_match.name,
        longest_match and longest_match.verdict,
    )


def make_section_urls(pattern: str, count: int, is_bad: bool | None) -> list[tuple]:
    """Generate (url, is_bad) rows from a URL pattern, labelling every second row."""
    urls = [
        pattern.format(number=i, slug=generate_text((pattern, i), 1))
        for i in range(count)
    ]
    return [(f"https://{url}", is_bad if i % 2 else None) for i, url in enumerate(urls)]


SITES = [
    *make_section_urls("mixed.org/news/{slug}", 120, False),
    *make_section_urls("mixed.org/casino/{number}", 6, True),
    *make_section_urls("mixed.org/poker/{number}", 6, True),
    *make_section_urls("mixed.org/slots/{number}", 6, True),
    *make_section_urls("lone.org/news/{slug}", 60, False),
    *make_section_urls("lone.org/casino/{number}", 6, True),
    *(
        row
        for user in "abcdefgh"
        for row in make_section_urls(f"blogs.org/{user}/ads/{{slug}}", 4, True)
    ),
    *(
        row
        for user in "abcdefgh"
        for row in make_section_urls(f"blogs.org/{user}/posts/{{slug}}", 8, False)
    ),
    *make_section_urls("unknown.org/casino/{number}", 20, None),
    *make_section_urls("spam.com/{number}.html", 40, True),
]


@pytest.fixture(scope="module")
def judged(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    urls = [(url,) for url in (*EDGE_CASE_URLS, *(url for url, _ in SITES))]
    pages_df = with_colliding_columns(
        make_df(session, "url string", urls), "verdict", "place"
    )
    return classify_urls(
        pages_df,
        make_df(session, "url string, is_bad boolean", SITES),
        URL_RULES,
        TreeSettings(max_depth=3),
    )


def collect_template_verdicts(classified_df, host: str) -> Counter:
    return collect_multiset(
        classified_df.filter(classified_df.host == host), "template", "verdict"
    )


def test_hosts_paths_and_rules_match_reference(judged):
    expected = Counter(
        (url, "extra", *compute_expected_rule_match(url))
        for url in (*EDGE_CASE_URLS, *(url for url, _ in SITES))
    )
    assert (
        collect_multiset(
            judged,
            "url",
            "place",
            "host",
            "path",
            "rule",
            "if(rule IS NULL, NULL, verdict)",
        )
        == expected
    )


def test_pools_labels_across_similar_bad_branches(judged):
    assert collect_template_verdicts(judged, "mixed.org") == {
        ("mixed.org/news/*", ALLOW): 120,
        ("mixed.org/{casino..slots}/{n}", BLOCK): 18,
    }
    assert collect_template_verdicts(judged, "lone.org") == {
        ("lone.org/news/*", ALLOW): 60,
        ("lone.org/casino/{n}", ALLOW): 6,
    }


def test_merges_similar_branches_into_wildcard_and_keeps_distinct_children(judged):
    assert collect_template_verdicts(judged, "blogs.org") == {
        ("blogs.org/*/ads/*", BLOCK): 32,
        ("blogs.org/*/posts/*", ALLOW): 64,
    }


def test_unlabelled_host_is_allowed_and_rules_override_tree(judged):
    assert collect_template_verdicts(judged, "unknown.org") == {
        ("unknown.org/casino/{n}", ALLOW): 20
    }
    assert collect_multiset(
        judged.filter("host = 'spam.com'"), "purity > 0.8", "rule", "verdict"
    ) == {(True, "com/", ALLOW): 40}


def learn_template_verdicts(spark, sites: list[tuple]) -> Counter:
    labels_df = make_df(spark, "url string, is_bad boolean", sites)
    return collect_multiset(
        classify_urls(labels_df.select("url"), labels_df), "template", "verdict"
    )


def test_blocks_small_bad_section_of_large_host(spark):
    sites = [
        *make_section_urls("big.org/news/{number}", 21_000, False),
        *make_section_urls("big.org/casino/{number}", 20, True),
    ]
    assert learn_template_verdicts(
        spark, [*sites, *make_section_urls("big.org/{slug}/{number}", 60, False)]
    ) == {
        ("big.org/news/{n}", ALLOW): 21_000,
        ("big.org/casino/{n}", BLOCK): 20,
        ("big.org/*/{n}", ALLOW): 60,
    }


def test_isolates_bad_section_among_many_of_equal_size(shuffling):
    shops = map("".join, product("mnopqrstuvw", repeat=3))
    sites = [
        (f"https://mall.org/{shop}/{i}", shop == "pop")
        for shop in shops
        for i in range(8)
    ]
    assert learn_template_verdicts(shuffling, sites) == {
        ("mall.org/*/{n}", ALLOW): 10_640,
        ("mall.org/pop/{n}", BLOCK): 8,
    }


@pytest.mark.parametrize("depth", [5, 2_000])
def test_distinguishes_sections_at_any_depth(spark, depth):
    prefix = "deep.org" + "/a" * depth
    sites = [
        *make_section_urls(prefix + "/ads/{slug}", 20, True),
        *make_section_urls(prefix + "/posts/{slug}", 40, False),
    ]
    assert learn_template_verdicts(spark, sites) == {
        (f"{prefix}/ads/*", BLOCK): 20,
        (f"{prefix}/posts/*", ALLOW): 40,
    }


def test_classifies_branches_independently_after_split(spark):
    sections = {
        "x/p": (60, True),
        "x/q": (20, False),
        "y/p": (60, False),
        "y/q": (20, True),
    }
    sites = [
        row
        for path, spec in sections.items()
        for row in make_section_urls(f"forks.org/a/{path}/{{number}}", *spec)
    ]
    assert learn_template_verdicts(
        spark, [*sites, ("https://forks.org/a", None), ("https://forks.org", None)]
    ) == {
        **{
            (f"forks.org/a/{path}/{{n}}", BLOCK if is_bad else ALLOW): count
            for path, (count, is_bad) in sections.items()
        },
        ("forks.org/a", ALLOW): 1,
        ("forks.org", ALLOW): 1,
    }


def test_block_takes_precedence_among_equal_length_rules(spark):
    pages_df = make_df(spark, "url string", [("x://a.org/",)])
    labels_df = make_df(spark, "url string, is_bad boolean", [])
    assert (
        classify_urls(
            pages_df, labels_df, [UrlRule(ALLOW, "org"), UrlRule(BLOCK, "org")]
        )
        .first()
        .verdict
        == BLOCK
    )
    assert classify_urls(pages_df.limit(0), labels_df).isEmpty()


def test_url_verdicts_classifies_every_page(spark, sample):
    expected = Counter(
        (page_id, *compute_expected_rule_match(url))
        for page_id, url in read_sample_rows(sample, "pages", "page_id", "url")
    )
    verdicts_df = url_verdicts(spark, str(sample)).filter(
        f"verdict IN ('{ALLOW}', '{BLOCK}')"
    )
    assert (
        collect_multiset(
            verdicts_df,
            "page_id",
            "host",
            "path",
            "rule",
            "if(rule IS NULL, NULL, verdict)",
        )
        == expected
    )
