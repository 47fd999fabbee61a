"""Allowing and blocking URLs by pattern rules, in built-in functions only.

Each rule is filed under the rarest literal token that any URL it fits must contain. A URL's tokens fetch the few
rules filed under them, and only those run their regular expression, so a list of millions of rules stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    struct,
    translate,
    when,
)

from ledgerloom.llm.row_keys import unique_column_name
from ledgerloom.operators.lookup import fits_broadcast, join_salted
from ledgerloom.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# In a rule, a token is literal only if no wildcard and no open end could make it part of a longer one.
_LITERAL_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Every URL also has these two. Rules without a literal token are filed under the first, and none under the second.
_ANY_URL, _THE_ROW = "*", "/"


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A-Z lower-cased. Empty if there is none."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """What follows the host up to a ``?`` or ``#``. Empty if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per input row, repeated ones too: its id, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains, if the URL's path starts
    with its own, and ``*`` stands for any characters within either part. A null path is an empty one, and a rule
    without host or verdict is ignored. The longest rule wins; of equally long ones a blocking one, and then the last
    by name. Where none fits, as for a null URL, the rule is null and the verdict is ``default``.
    """
    urls = pages.select(
        col(id_col).alias("id"),
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
    )
    address = concat("host", "path")
    own_tokens = array_distinct(regexp_extract_all(address, lit(_TOKEN_PATTERN), 0))
    tokens = urls.withColumn(
        "token", explode(concat(own_tokens, lit([_ANY_URL, _THE_ROW])))
    )
    index = stage(index_rules(rules, tokens), "url-rules")
    if fits_broadcast(index):
        fetched = tokens.join(broadcast(index), "token", "left")
    else:
        fetched = join_salted(tokens, index, "token", spread_by="id", how="left")
    is_row = col("token") == _THE_ROW
    fitting = fetched.filter(is_row | regexp_like(address, "pattern"))
    ranking = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    judged = fitting.groupBy("id", "host", "path").agg(
        F.max(ranking).alias("best"), count_if(is_row).alias("copies")
    )
    return judged.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        col("id").alias(id_col),
        "host",
        "path",
        col("best.rule").alias("rule"),
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def filter_allowed_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_col: str = "url",
    id_col: str = "page_id",
) -> DataFrame:
    """The rows, unchanged and repeated ones too, whose URL :func:`judge_urls` allows.

    If the table has the id column, verdicts come back by id and URL, so a URL of very many rows is no hot key.
    """
    key = unique_column_name(pages, "key")
    ids = [col(id_col).alias("id")] if id_col in pages.columns else []
    identity = struct(*ids, col(url_col).alias("url"))
    verdicts = evaluate_url_rules(
        pages.select(identity.alias(key)).distinct(), rules, default, key, f"{key}.url"
    )
    return pages.join(
        verdicts.filter(col("verdict") != ALLOW).select(key),
        identity == col(key),
        "left_anti",
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """``token, rule, pattern, verdict``: each rule once, under its literal token that the fewest URLs have."""
    path = regexp_replace(coalesce("path", lit("")), r"\A(?=[^/])", "/")
    usable = (
        rules.select(
            _ascii_lower(col("host")).alias("host"), path.alias("path"), "verdict"
        )
        .dropna()
        .distinct()
    )
    closed = concat("host", when(col("path") == "", "/").otherwise(col("path")))
    literals = regexp_extract_all(closed, lit(_LITERAL_TOKEN_PATTERN), 0)
    choices = usable.filter("host != ''").select(
        concat("host", "path").alias("rule"),
        _rule_regex().alias("pattern"),
        "verdict",
        explode(when(size(literals) > 0, literals).otherwise(lit([_ANY_URL]))).alias(
            "token"
        ),
    )
    frequencies = url_tokens.groupBy("token").agg(count("*").alias("urls"))
    counted = join_salted(choices, frequencies, "token", spread_by="rule", how="left")
    rarity = struct(coalesce("urls", lit(0)), -length("token"), "token")
    return counted.groupBy("rule", "pattern", "verdict").agg(
        min_by("token", rarity).alias("token")
    )


def _rule_regex() -> Column:
    """A rule as a regular expression over host and path. A path's wildcards never backtrack, so long URLs are safe."""

    def quoted(part: str) -> Column:
        return regexp_replace(part, r"[\p{Punct}&&[^*]]", r"\\$0")

    host = regexp_replace(quoted("host"), r"\*+", "[^/]*")
    path = regexp_replace(quoted("path"), r"\*+([^*]*)", "(?>.*?$1)")
    return concat(lit(r"(?s)\A(?:[^/]*\.)?"), host, lit("(?![^/])"), path)


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())
