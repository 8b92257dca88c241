"""Tests for rule-based and vocabulary-based URL filtering. All URLs are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rxtide.llm import jobs
from rxtide.llm.jobs import URL_RULES
from rxtide.llm.url_filter import Rule, RuleIndex, UrlVocabulary, judge_urls
from tests.helpers import values
from tests.llm.helpers import with_clashing_columns, write_source

HOSTS = st.text("a.", max_size=5)
PATHS = st.text("a/", max_size=2)


def run_url_filter(spark, urls, *options):
    pages_df = spark.createDataFrame(
        enumerate(urls), "page_id bigint, url string"
    ).coalesce(2)
    return judge_urls(
        with_clashing_columns(
            pages_df, "host", "rule", "verdict", "terms", "page", "_salt"
        ),
        *options,
    )


def test_longest_matching_rule_takes_precedence(any_spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://a.org?next=/es/": ("a.org", "", None, "allow"),
        "HTTP://WWW.Éxample.ORG/ES/#x": ("www.Éxample.org", "/ES/", "org/", "allow"),
        "http://m.example.org/es/1?q=a://b": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/\nx": ("a.com", "/de/\nx", "com/de/", "block"),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        "http://a.com/fr/xxx": ("a.com", "/fr/xxx", "com/fr/", "allow"),
        "http://a.com/en/xxx": ("a.com", "/en/xxx", None, "block"),
    }
    result_df = run_url_filter(any_spark, cases, URL_RULES)
    assert values(result_df, "host", "path", "rule", "verdict", by="page_id") == [
        *cases.values()
    ]
    assert result_df.columns == run_url_filter(any_spark, cases).columns


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = [
        ("http://a.test/WAREZ2", 1, 0, "block"),
        ("http://a.test/%78xx", 1, 0, "block"),
        ("http://essex.test/sussex/casinos", 0, 0, "allow"),
        ("http://casino.test/casino/casino", 0, 1, "allow"),
        ("http://a.test/free-adult-education", 0, 2, "allow"),
        ("http://casino.test/?bonus=1", 0, 2, "block"),
        ("http://casino.test/?bonus=1", 0, 2, "block"),
        ("http://a.test/" + "a/" * 600_000 + "keygen", 1, 0, "block"),
        ("", 0, 0, "allow"),
    ]
    actual = values(
        run_url_filter(spark, [case[0] for case in cases]),
        "strict_hits",
        "soft_hits",
        "verdict",
        by="page_id",
    )
    assert actual == [case[1:] for case in cases]


def test_handles_rule_length_ties_empty_vocabulary_and_empty_input(spark):
    rules = [Rule("block", "a.b", "/c"), Rule("allow", "b", "/cde")]
    result_df = run_url_filter(
        spark, ["x://a.b/cde", "x://c/xxx"], rules, UrlVocabulary((), {})
    )
    assert values(result_df, "verdict", by="page_id") == ["block", "allow"]
    assert run_url_filter(spark, []).collect() == []


def test_handles_large_blocklist_and_deeply_nested_subdomains(spark):
    rules = [
        *(Rule("block", f"site{n}.test", "/") for n in range(100_000)),
        Rule("allow", "site7.test", "/help/"),
    ]
    hosts = [
        "www.site99999.test",
        "site7.test",
        "site100000.test",
        "a." * 300_000 + "site5.test",
    ]
    actual = values(
        run_url_filter(spark, [f"x://{host}/help/" for host in hosts], rules),
        "rule",
        "verdict",
        by="page_id",
    )
    assert [rule for rule, _ in actual] == [
        "site99999.test/",
        "site7.test/help/",
        None,
        "site5.test/",
    ]
    assert [verdict for _, verdict in actual] == ["block", "allow", "allow", "block"]


@given(
    st.lists(st.builds(Rule, st.sampled_from(["allow", "block"]), HOSTS, PATHS)),
    HOSTS,
    PATHS,
)
def test_rule_index_matches_linear_scan(rules, host, path):
    matches = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    assert RuleIndex(rules).longest_fit(host, path) == max(
        matches, key=lambda rule: len(rule.name), default=None
    )


@given(st.text("ab-1", max_size=15))
def test_term_counts_match_regex_search(url):
    terms = ["a", "ab", "aba", "a-a"]
    expected = Counter(
        term for term in terms for _ in re.finditer(f"(?<![ab])(?={term}(?![ab]))", url)
    )
    assert UrlVocabulary(terms, {}).count(url) == expected


def test_rule_table_matches_linear_scan_with_and_without_broadcast(any_spark):
    rng = random.Random(0)

    def make_host_and_path(host_size, path_size):
        path = "/" + "".join(rng.choices("é/", k=rng.randint(0, path_size)))
        return (
            "".join(rng.choices("ab.", k=rng.randint(0, host_size))),
            path[: rng.randint(0, 9)],
        )

    def find_longest_match(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
            default=None,
        )
        return (best.name, best.verdict) if best else (None, "allow")

    rules = [
        Rule(rng.choice(["allow", "block"]), *make_host_and_path(3, 3))
        for _ in range(150)
    ]
    url_parts = [
        *(make_host_and_path(6, 5) for _ in range(600)),
        *[("a.b", "/é")] * 300,
        ("a." * 100_000 + "b", "/" * 100_000),
    ]
    rules_df = any_spark.createDataFrame(rules + rules[:9]).coalesce(2)
    result_df = run_url_filter(
        any_spark, [f"x://{host}{path}" for host, path in url_parts], rules_df
    )
    assert values(result_df, "rule", "verdict", by="page_id") == [
        find_longest_match(*parts) for parts in url_parts
    ]
    assert run_url_filter(any_spark, [], rules_df).collect() == []


def test_job_loads_rules_and_terms_from_files(spark, spark_at_scale, tmp_path):
    def write_csv(name, *lines):
        (tmp_path / name).write_text("\n".join(lines))
        return str(tmp_path / name)

    urls = [
        "x://a.com/de/xxx",
        "x://www.bad.test",
        "x://a.test/spam",
        "x://a.test/pills",
        "x://cheap.test/pills",
    ]
    source = write_source(
        tmp_path, pages=pa.table({"page_id": range(len(urls)), "url": urls})
    )
    rules_path = write_csv("rules.csv", "host,verdict,path", "BAD.test,block,")
    terms_path = write_csv(
        "terms.csv", "term,weight", "Spam,", "cheap,1", "pills,2", ",5"
    )
    actual = values(
        jobs.judge_urls(spark, source, rules_path, terms_path), "verdict", by="page_id"
    )
    assert actual == ["allow", "block", "block", "allow", "block"]
    assert set(
        values(
            jobs.judge_urls(spark, source, write_csv("none.csv", "verdict,host,path")),
            "rule",
        )
    ) == {None}
    with pytest.raises(Exception, match="must allow or block"):
        jobs.judge_urls(
            spark, source, write_csv("faulty.csv", "verdict,host,path", "deny,a.test,/")
        )
    with pytest.raises(ValueError, match="maxBroadcastBytes"):
        jobs.judge_urls(spark_at_scale, source, terms=terms_path)
