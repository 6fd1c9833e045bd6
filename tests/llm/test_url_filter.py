"""Test that the Bloom cascade is exact on its key universe and verdicts match brute force. All URLs are synthetic."""

import itertools
import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from listwright.llm import jobs, reference_sql
from listwright.llm.bloom_cascade import BloomCascade
from listwright.llm.url_filter import (
    RULE_SCHEMA,
    apply_url_rules,
    build_host_block_list,
)
from tests.comparison import assert_matches_sql, rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://example.org",
    "http://EXAMPLE.Org/es/",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://a.b.example.org/en/12?x=/es/#y",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "http://example.com?next=http://example.com/de/",
    "ftp://É.com/de/\nx",
    "x://com/fr/",
    "http://www.SPAM-farm.example.com/en/",
    "http://www.spam-farm.example.com/fr/",
    "http://scampi.example.com/en/",
    f"http://{'a.' * 20_000}com/de/{'b' * 50_000}",
]


def test_bloom_cascade_is_exact_on_key_universe(spark):
    universe = spark.range(40_000).select(col("id").cast("string").alias("key"))
    member_keys = spark.range(0, 50_000, 5).select(
        col("id").cast("string").alias("key")
    )
    cascade = BloomCascade.build(member_keys, universe.union(universe.limit(10)))
    is_member = cascade.levels_passed(pa.array(map(str, range(40_000)))) % 2 == 1
    assert is_member.tolist() == [key % 5 == 0 for key in range(40_000)]
    assert len(cascade.levels) > 3
    assert sum(bitset.nbytes for _, bitset in cascade.levels) < 2 * 10_000


@pytest.mark.parametrize("rules_per_pass", [1000, 50])
def test_verdicts_match_brute_force_without_joins(table, rules_per_pass):
    rng = random.Random(7)
    hosts = [
        ".".join(labels)
        for size in (1, 2, 3)
        for labels in itertools.product(["a", "b", "ab"], repeat=size)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/y/x"]
    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths))
        for _ in range(70)
    ]
    invalid_rules = [
        (None, "a", "/"),
        ("maybe", "a", "/x"),
        ("block", None, "/"),
        ("block", "a", "b/x"),
    ]
    url_parts = list(itertools.product(hosts, paths)) * 2

    def evaluate_rules(host, path):
        matches = [
            (len(h + p), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, verdict, rule = max(matches, default=(0, "block", None))
        return host, path, rule, verdict

    urls = [
        (n, f"x://{host}{path}?q", 0, 0) for n, (host, path) in enumerate(url_parts)
    ]
    pages = table("n int, url string, host int, verdict int", *urls)
    result = apply_url_rules(
        pages,
        table(RULE_SCHEMA, *rules, *invalid_rules),
        unlisted="block",
        rules_per_pass=rules_per_pass,
    )
    assert [row[2:] for row in rows(result)] == [
        evaluate_rules(*parts) for parts in url_parts
    ]
    assert "Join" not in result._jdf.queryExecution().executedPlan().toString()


def test_block_list_applies_only_when_no_rule_matches(table):
    rules = table(RULE_SCHEMA, ("allow", "example", "/help"))
    block_list = table(
        "host string, verdict int",
        ("Bad.example", 0),
        ("bad.example", 0),
        (None, 0),
        ("", 0),
    )
    expected = [
        (None, None, "allow"),
        ("x://a.bad.example", None, "block"),
        ("x://bad.example/help/1", "example/help", "allow"),
        ("x://bad.example/shop", None, "block"),
        ("x://notbad.example/shop", None, "allow"),
    ]
    result = apply_url_rules(
        table("url string", *(url for url, _, _ in expected)), rules, block_list
    )
    assert rows(result.select("url", "rule", "verdict")) == expected


def test_block_list_uses_host_suffix_starting_at_matching_label(table):
    hosts = [
        "www.Spam-Farm.example",
        "spam-farm.example",
        "poker.casino24.example",
        "scampi.example/spam",
    ]
    pages = table(
        "url string, labels int", (None, 0), *((f"x://{host}", 0) for host in hosts)
    )
    assert rows(build_host_block_list(pages)) == [
        ("casino24.example",),
        ("spam-farm.example",),
    ]
    assert rows(build_host_block_list(pages, words=[])) == []


def test_all_pages_get_default_verdict_without_rules(table):
    result = apply_url_rules(table("url string", "http://a/", None), table(RULE_SCHEMA))
    assert rows(result.select("rule", "verdict")) == [(None, "allow")] * 2


def test_job_matches_reference_sql(spark, sample_dir, corpus_dir):
    for data_dir in (sample_dir, corpus_dir(pages=enumerate(EDGE_CASE_URLS))):
        connection = duckdb.connect()
        connection.read_parquet(f"{data_dir}/pages.parquet").create("pages")
        assert_matches_sql(
            jobs.url_verdicts(spark, data_dir),
            connection,
            reference_sql.URL_VERDICTS_SQL,
        )
