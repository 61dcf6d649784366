import random
import re

import pytest
from pyspark.sql.functions import col, count_if

from tallyback.llm.bloom import BlockedBloomFilter
from tallyback.llm.queries import URL_RULES, read_table, url_filter
from tallyback.llm.urls import classify_urls, build_rule_table
from tests.llm.corpora import make_corpus, sorted_rows, uses_python_udf


def make_pages(spark, rows):
    return make_corpus(spark, rows, "host", "rule", "verdict").withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def reference_url_match(page_id, url, rules):
    url_parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_parts[1].encode().lower().decode(), url_parts[2])
        if url_parts
        else ("", "")
    )
    parsed_rules = (
        (rule, *re.fullmatch("([^/]*)(.*)", rule).groups()) for rule in rules
    )
    matching_rules = [
        rule
        for rule, host_suffix, path_prefix in parsed_rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    return (
        page_id,
        host,
        path,
        max(matching_rules, key=lambda rule: (len(rule), rule), default=None),
    )


def test_url_filter_matches_reference_for_sample_and_edge_cases(
    either_spark, sample_dir, tmp_path
):
    urls = [
        None,
        "",
        "example.net/de/",
        "HTTP://WWW.Example.NET/EN/?q=/en/#/en/",
        "http://badexample.net/en/1",
        "http://example.net/en",
        "http://net/",
        "http://internet/",
        "http://example.net.example.org/fr/\n",
        "http://É.org/fr/x://y",
        "://?/",
        "http://" + "a." * 100_000 + "example.com/de/" + "b" * 200_000,
    ]
    rows = [*enumerate(urls), (3, urls[3]), (None, urls[4])]
    rows += (
        read_table(either_spark, sample_dir, "pages").select("page_id", "url").collect()
    )
    make_pages(either_spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = url_filter(either_spark, str(tmp_path))
    expected_matches = [
        reference_url_match(*row, URL_RULES["allow"] + URL_RULES["block"])
        for row in rows
    ]
    expected_rows = [
        (*row, "block" if row[3] in URL_RULES["block"] else "allow")
        for row in expected_matches
    ]
    assert sorted_rows(row[:5] for row in result_df.collect()) == sorted_rows(
        expected_rows
    )
    assert not uses_python_udf(result_df)


def test_obfuscated_urls_are_classified_by_canonical_form(spark):
    urls = [
        "http://x.net:8080/a",
        "http://me@example.com./de/",
        "http://example.com//./de/",
        "http://x.net",
    ]
    result_df = classify_urls(
        make_pages(spark, list(enumerate(urls))), build_rule_table(spark, **URL_RULES)
    ).orderBy("page_id")
    assert [row[4:] for row in result_df.collect()] == [
        (None, "block", rule)
        for rule in ("net/", "example.com/de/", "example.com/de/", "net/")
    ]


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_bloom_filter_false_positives_do_not_affect_results(spark, max_blocks):
    rng = random.Random(3)

    def generate_host_and_path(num_labels, num_segments) -> str:
        return (
            ".".join(rng.choices("abcdefghijkl", k=num_labels))
            + "/"
            + "/".join(rng.choices("xyz", k=num_segments))
        )

    rules = [
        generate_host_and_path(rng.randint(2, 3), rng.randint(0, 3)) for _ in range(600)
    ]
    rows = [
        (page_id, f"https://{generate_host_and_path(4, 3)}") for page_id in range(400)
    ]
    result_df = classify_urls(
        make_pages(spark, rows),
        build_rule_table(spark, block=rules),
        max_blocks=max_blocks,
    )
    expected = [reference_url_match(*row, rules) for row in rows]
    assert (
        sorted(result_df.select("page_id", "host", "path", "rule").collect())
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = BlockedBloomFilter(spark.range(20_000)).possible_hits(
        spark.range(220_000)
    )
    true_positives, false_positives = candidates_df.agg(
        count_if(col("id") < 20_000), count_if(col("id") >= 20_000)
    ).first()
    assert true_positives == 20_000 and false_positives < 0.005 * 200_000


def test_handles_conflicting_rules_null_rules_and_empty_inputs(spark):
    pages_df = make_pages(spark, [(1, "http://a.org/")])
    conflicting_rules_df = build_rule_table(
        spark, allow=["org/", None], block=["ORG/", "org/"]
    )
    assert classify_urls(pages_df, conflicting_rules_df).first().verdict == "block"
    assert (
        classify_urls(pages_df, build_rule_table(spark), default="review")
        .first()
        .verdict
        == "review"
    )
    assert classify_urls(make_pages(spark, []), conflicting_rules_df).collect() == []
