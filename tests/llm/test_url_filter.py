"""Test Bloom filter cascade membership and URL rule verdicts. The URLs are made up."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stakefile.llm.bloom_cascade import (
    CascadeTooLarge,
    build_cascade,
    with_matching_keys,
)
from stakefile.llm.queries import URL_RULES
from stakefile.llm.url_filter import build_keyword_blocklist, classify_urls
from tests.llm.corpus import get_executed_plan
from tests.support.tables import assert_same_rows, create_df

RULES_SCHEMA = "verdict string, host string, path string"
EXTRA_RULES = [
    ("allow", "tie.test", "/a"),
    ("block", "TIE.test", "/a"),
    ("block", "TIE.test", "/a"),
    ("block", "whole.test", None),
    ("block", None, "/"),
    (None, "test", "/"),
    ("block", "example.ne", "t"),
]
LONG_HOST_PREFIX = "a." * 50_000
# Each case is a URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/x?q=/#f",
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org?/es/", "example.org", "", None, "allow"),
    ("a://com/de/?u=b://org/", "com", "/de/", "com/de/", "block"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("http://É.test/\n#", "É.test", "/\n", None, "allow"),
    ("http://tie.test/a", "tie.test", "/a", "tie.test/a", "block"),
    ("http://a.whole.test", "a.whole.test", "", "whole.test", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://m.bad.example.com/en/", "m.bad.example.com", "/en/", None, "block"),
    ("http://m.bad.example.com/fr/", "m.bad.example.com", "/fr/", "com/fr/", "allow"),
    (
        f"x://{LONG_HOST_PREFIX}org/{LONG_HOST_PREFIX}",
        f"{LONG_HOST_PREFIX}org",
        f"/{LONG_HOST_PREFIX}",
        "org/",
        "allow",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, urls):
    df = create_df(spark, "page_id bigint, url string", urls)
    return df.selectExpr(
        "*", *(f"0 AS {name}" for name in ("host", "path", "rule", "key"))
    )


def test_cascade_is_exact_over_its_universe(spark):
    universe_df = spark.range(60_000).selectExpr("string(id % 30000) AS key")
    blocklist_df = spark.range(0, 40_000, 40).selectExpr("string(id) AS key")
    cascade = build_cascade(blocklist_df, universe_df, bits_per_key=4)
    is_member = cascade.contains(pa.array(map(str, range(30_000))))
    assert is_member.nonzero()[0].tolist() == list(range(0, 30_000, 40))
    assert len(cascade.levels) > 4
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(blocklist_df, universe_df, max_bytes=100)


def test_oversized_blocklist_is_applied_in_multiple_passes(spark):
    df = spark.range(0, 3_000, numPartitions=2)
    keys = F.expr("array(string(id), string(id + 1))")
    blocklist_df = spark.range(0, 3_000, 10, 2).selectExpr("string(id) AS key")
    with pytest.raises(CascadeTooLarge):
        build_cascade(blocklist_df, blocklist_df, max_bytes=400)

    result_df = with_matching_keys(df, keys, blocklist_df, max_bytes=400)
    expected = {
        n: [str(k) for k in (n, n + 1) if k in range(0, 3_000, 10)]
        for n in range(3_000)
    }
    assert dict(result_df.collect()) == expected
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
    with pytest.raises(CascadeTooLarge, match="even one key"):
        with_matching_keys(df, keys, blocklist_df, max_bytes=7)


@pytest.mark.parametrize("bits_per_key", [2, 16])
def test_applies_longest_matching_rule_then_blocklist(spark, bits_per_key):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    classified_df = classify_urls(
        make_pages_df(spark, [(page_id, case[0]) for page_id, case in cases]),
        create_df(spark, RULES_SCHEMA, [*URL_RULES, *EXTRA_RULES]),
        create_df(spark, "host string", [("Bad.example.com",), (None,), ("",)]),
        bits_per_key,
    )
    assert_same_rows(
        [row[:5] for row in classified_df.collect()],
        [(n, *case[1:]) for n, case in cases],
    )
    assert "Join" not in get_executed_plan(
        classified_df
    ) and "Exchange" not in get_executed_plan(classified_df)


def test_keyword_blocklist_matches_whole_words_in_domain(spark):
    hosts = [
        "m.big-casino.example.net",
        "a.big-casino.example.net",
        "roads.test",
        "ads.test",
    ]
    blocklist_df = build_keyword_blocklist(
        make_pages_df(spark, [(1, f"http://{host}/poker") for host in hosts])
    )
    assert_same_rows(
        blocklist_df.collect(), [("big-casino.example.net",), ("ads.test",)]
    )


def test_handles_empty_inputs(spark):
    empty_df = make_pages_df(spark, [])
    single_page_df = make_pages_df(spark, [(1, "http://a.test/")])
    empty_blocklist_df = build_keyword_blocklist(empty_df)
    assert classify_urls(
        empty_df, create_df(spark, RULES_SCHEMA, URL_RULES), empty_blocklist_df
    ).isEmpty()
    assert (
        classify_urls(
            single_page_df, create_df(spark, RULES_SCHEMA, []), empty_blocklist_df
        )
        .first()
        .verdict
        == "allow"
    )
