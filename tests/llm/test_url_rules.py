import random
import re

import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.url_rules import (
    index_rules,
    evaluate_url_rules,
    filter_allowed_urls,
)
from ledgerloom.sources.tables import table_path
from tests.llm.corpus import with_conflicting_columns
from tests.support.comparing import assert_matches_sql, collect_sorted_rows

RULE_SCHEMA = "host string, path string, verdict string"


def collect_url_verdicts(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(urls, "page_id long, url string")
    )
    return collect_sorted_rows(
        evaluate_url_rules(
            pages_df, spark.createDataFrame(list(rules), RULE_SCHEMA), **options
        )
    )


def test_verdicts_match_reference_sql_on_sample(spark, sample_dir):
    sql = f"CREATE VIEW pages AS FROM '{table_path(sample_dir, 'pages')}'; {queries.URL_VERDICTS_SQL}"
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert assert_matches_sql(verdicts_df, sql, sample_dir) > 0
    assert verdicts_df.select("rule").distinct().count() == len(queries.URL_RULES) + 1


def test_handles_edge_case_urls(spark):
    long_path = "/en/" + "a/" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/x?a=/b#c",
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?q=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://net.example.com/de", "net.example.com", "/de", None, "allow"),
        (
            "http://example.org/x.net/://a.net/",
            "example.org",
            "/x.net/://a.net/",
            None,
            "allow",
        ),
        ("://É\n.net/\n", "É\n.net", "/\n", "net/", "block"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    ]
    actual = collect_url_verdicts(
        spark, [(n, case[0]) for n, case in enumerate(cases)], queries.URL_RULES
    )
    assert actual == [(n, *case[1:]) for n, case in enumerate(cases)]


def test_handles_duplicate_rows_tied_rules_and_null_rules(spark):
    rules = [
        ("a.test", "/", "allow"),
        *[("A.test", "/", "block")] * 2,
        (None, "/", "block"),
        ("a.test", "/x", None),
    ]
    actual = collect_url_verdicts(spark, [(None, "x://a.test/x")] * 2, rules)
    assert actual == [(None, "a.test", "/x", "a.test/", "block")] * 2


def test_filter_returns_allowed_rows_unchanged(spark):
    urls = [(None,), ("x://a.net/",), *[("x://example.net/en/",)] * 2]
    pages_df = with_conflicting_columns(spark.createDataFrame(urls, "url string"))
    allowed_df = filter_allowed_urls(
        pages_df, spark.createDataFrame(list(queries.URL_RULES), RULE_SCHEMA)
    )
    assert (collect_sorted_rows(allowed_df, "url"), allowed_df.columns) == (
        [urls[0], *urls[2:]],
        pages_df.columns,
    )


def test_filter_spreads_skewed_url_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    allowed = [(page_id, "x://a.org/fr/") for page_id in (None, *range(200))]
    blocked = [(None, None), (1, None), (1, "x://a.net/"), (None, "x://a.net/")]
    pages_df = spark.createDataFrame(allowed + blocked, "page_id long, url string")
    allowed_df = filter_allowed_urls(
        pages_df,
        spark.createDataFrame(list(queries.URL_RULES), RULE_SCHEMA),
        default="block",
    )
    rows = collect_sorted_rows(
        allowed_df.selectExpr("*", "spark_partition_id() AS task")
    )
    assert [row[:2] for row in rows] == allowed
    assert len({row[2] for row in rows}) > 4


def test_handles_empty_input(spark):
    assert collect_url_verdicts(spark, [], queries.URL_RULES) == []
    assert collect_url_verdicts(spark, [(1, "x://a.test")], [], default="block") == [
        (1, "a.test", "", None, "block")
    ]


def test_indexes_rule_by_rarest_complete_token(spark):
    rules = [
        ("shop.test", "/cart/it", "block"),
        ("ads*.test", None, "block"),
        ("*", "/*x", "block"),
    ]
    tokens_df = spark.createDataFrame(
        [("test",)] * 3 + [("shop",)] * 2 + [("cart",)], "token string"
    )
    index_df = index_rules(spark.createDataFrame(rules, RULE_SCHEMA), tokens_df)
    assert collect_sorted_rows(index_df, "rule", "token") == [
        ("*/*x", "*"),
        ("ads*.test", "test"),
        ("shop.test/cart/it", "cart"),
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_indexed_verdicts_match_brute_force(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rng = random.Random(7)

    def random_text(alphabet: str, max_length: int, min_length: int = 0) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def matches_rule(host: str, path: str, rule: tuple) -> bool:
        host_pattern, path_pattern = (
            ".*".join(map(re.escape, part.split("*"))) for part in rule[:2]
        )
        return bool(
            re.fullmatch(rf"(.*\.)?{host_pattern}", host)
            and re.match(path_pattern, path)
        )

    paths = [rng.choice(["", "/" + random_text("ab/*+\\$", 3)]) for _ in range(90)]
    rules = [
        (random_text("aab.*", 4, 2), path, rng.choice(["allow", "block"]))
        for path in paths
    ]
    urls = [
        (
            random_text("aab.", 6),
            rng.choice(["", *["/" + random_text("ab/+\\$", 5)] * 4]),
        )
        for _ in range(600)
    ]
    expected = []
    for page_id, url in enumerate(urls):
        matches = [
            (len(r[0] + r[1]), r[2] == "block", r[0] + r[1], r[2])
            for r in rules
            if matches_rule(*url, r)
        ]
        expected.append((page_id, *url, *max(matches, default=(None, "allow"))[-2:]))
    assert (
        collect_url_verdicts(
            spark,
            [(n, f"x://{host}{path}") for n, (host, path) in enumerate(urls)],
            rules,
        )
        == expected
    )
    assert len({row[3] for row in expected}) > 20
