"""Classify URLs against allowlists and blocklists of any size, using only built-in Spark functions.

Each URL is expanded into a few candidate rules that pair a host suffix with a path prefix. A Bloom
filter built from the rules drops nearly all candidates before the shuffle, and an exact hash join
resolves the rest.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from tallyback.llm.bloom import BlockedBloomFilter
from tallyback.llm.tasks import store
from tallyback.operators.rows import create_literal_df


def build_rule_table(
    spark: SparkSession, allow: Sequence[str] = (), block: Sequence[str] = ()
) -> DataFrame:
    """A table for ``judge_urls`` from a few rules such as ``example.com/de/``."""
    rules_by_verdict = {"allow": allow, "block": block}
    rows = [
        {"rule": rule, "verdict": verdict}
        for verdict, rules in rules_by_verdict.items()
        for rule in rules
    ]
    return create_literal_df(spark, rows, "rule string, verdict string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", **bloom_options: int
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``canonical_rule`` per page.

    The host follows the first ``://`` and is ASCII-lowercased; the path runs from there to any query or
    fragment. A rule matches its host and all subdomains if the rule's path is a prefix of the URL's.
    The longest matching ``rule`` sets the verdict, and block rules win ties.

    If no rule matches the raw URL, the verdict falls back to ``canonical_rule``: the longest match after
    stripping the user info, port and trailing dot from the host and normalizing ``//``, ``/./`` and an
    empty path to ``/``. If neither form matches, the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Page IDs may be
    null or duplicated, and rules may be duplicated. Rules containing a null and extra columns are ignored.

    Args:
        rules: Table of ``rule`` (a host followed by a path) and ``verdict``.
        bloom_options: Sizing options passed to ``BlockedBloomFilter``. They do not affect the result.
    """
    normalized_rules = store(
        rules.dropna(subset=["rule", "verdict"])
        .groupBy(
            _ascii_lower(substring_index("rule", "/", 1)).alias("rule_host"),
            regexp_extract("rule", "(?s)/.*", 0).alias("rule_path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .filter("rule_host != ''")
    )
    rule_keys = normalized_rules.select("rule_host", "rule_path")
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_urls = pages.select(
        "page_id", "url", _ascii_lower(host).alias("host"), path.alias("path")
    )

    hits = BlockedBloomFilter(rule_keys, **bloom_options).possible_hits(
        _generate_candidate_rules(parsed_urls, rule_keys)
    )
    rule = concat("rule_host", "rule_path")
    rule_priority = struct(length(rule).alias("length"), "verdict", rule.alias("rule"))
    # Materialize so that AQE can split the skewed partition when many pages share a URL.
    best_matches = store(
        hits.join(normalized_rules.hint("shuffle_hash"), rule_keys.columns)
        .groupBy("host", "path")
        .agg(
            *(
                F.max(when(col(form), rule_priority)).alias(form)
                for form in ("written", "canonical")
            )
        )
    )
    # Force a sort-merge join: URLs compress so well that Spark would try to broadcast far too many rows.
    return parsed_urls.join(
        best_matches.hint("merge"), ["host", "path"], "left"
    ).select(
        *parsed_urls.columns,
        col("written.rule").alias("rule"),
        coalesce("written.verdict", "canonical.verdict", lit(default)).alias("verdict"),
        col("canonical.rule").alias("canonical_rule"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _generate_candidate_rules(
    parsed_urls: DataFrame, rule_keys: DataFrame
) -> DataFrame:
    """Truncate each URL's raw and canonical forms to every (host label count, path length) in the rules."""
    shapes = rule_keys.selectExpr(
        "size(split(rule_host, '[.]')) AS labels", "length(rule_path) AS length"
    ).distinct()
    all_shapes = shapes.agg(collect_list(struct("labels", "length"))).scalar()
    raw_form = array("host", "path")
    canonical_form = array(
        regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*+)?\z", ""),
        regexp_replace(concat(lit("/"), "path"), r"/(\.?/)++", "/"),
    )
    return (
        parsed_urls.select(
            "host", "path", raw_form.alias("written"), canonical_form.alias("canonical")
        )
        .selectExpr("*", "explode(array_distinct(array(written, canonical))) AS form")
        .select("*", inline(all_shapes))
        .filter("length(form[1]) >= length")
        .selectExpr(
            "host",
            "path",
            "form = written AS written",
            "form = canonical AS canonical",
            "substring_index(form[0], '.', -labels) AS rule_host",
            "left(form[1], length) AS rule_path",
        )
    )
