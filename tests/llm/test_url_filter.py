import pytest
from pyspark.sql import functions as F

from reelmart.llm import queries
from reelmart.llm.queries_sql import URL_RULE_VERDICTS
from reelmart.llm.recipe import URL_RULES
from reelmart.llm.url_filter import TemplateSettings, UrlRule, classify_urls
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    fetch_sql_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, spam boolean"


def test_rule_verdicts_match_sql_reference(spark, sample_tables):
    classified_df = queries.url_verdicts(spark, sample_tables)
    rule_verdicts_df = classified_df.select(
        "page_id", "host", "path", "rule", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_same_rows(
        rule_verdicts_df.collect(), fetch_sql_rows(sample_tables, URL_RULE_VERDICTS)
    )


@pytest.mark.usefixtures("like_a_large_cluster")
def test_labels_propagate_to_unlabelled_pages_with_same_template(spark):
    site = "https://shop.example"
    labelled = [(f"{site}/tag/{generate_text(1, n)}", True) for n in range(20)]
    labelled += [
        (f"{site}/{lang}/item/{n}", n == 0)
        for lang in ("de", "en", "fr")
        for n in range(20)
    ]
    labelled += [
        (f"{site}/{lang}/print/{n}", n == 0 or None)
        for lang in ("de", "en", "fr")
        for n in range(3)
    ]
    labelled += [(f"{site}/promo/{n}", n == 0 or None) for n in range(5)]
    expected = {
        f"{site}/tag/unseen": ("/tag/*", 21 / 22, "block"),
        f"{site}/en/item/999?x=1": ("/{clean}/item/{n}", 4 / 62, "allow"),
        f"{site}/fr/print/77": ("/{clean}/print/{n}", 4 / 5, "block"),
        f"{site}/promo/77": ("/promo/{n}", 2 / 3, "allow"),
        "https://other.example/tag/unseen": ("/*/*", 1 / 2, "allow"),
    }
    rows = [
        (n, *row)
        for n, row in enumerate([*labelled, *((url, None) for url in expected)])
    ]
    classified_df = classify_urls(
        table(spark, rows, PAGES_SCHEMA), is_bad=F.col("spam")
    ).filter(F.col("url").isin(*expected))
    actual = classified_df.select("url", "template", "purity", "verdict").collect()
    assert_same_rows(actual, [(url, *values) for url, values in expected.items()])


def test_rules_label_templates_and_override_template_verdicts(spark):
    rules = [UrlRule("block", "a.example", f"/ads/{n}/") for n in range(9)] + [
        UrlRule("allow", "example", "/ads/9/")
    ]
    pages_df = table(
        spark, [(n, f"http://a.example/ads/{n}/") for n in range(11)], PAGES_SCHEMA
    )
    classified_df = (
        classify_urls(pages_df, rules)
        .filter("page_id > 7")
        .select("page_id", "rule", "verdict")
    )
    assert_same_rows(
        classified_df.collect(),
        [
            (8, "a.example/ads/8/", "block"),
            (9, "example/ads/9/", "allow"),
            (10, None, "block"),
        ],
    )


def test_duplicates_of_one_spam_url_do_not_block_template(spark):
    rows = [
        (n, f"http://a.example/post/{min(n, 6)}", n > 5 or None) for n in range(300)
    ]
    classified_df = classify_urls(
        table(spark, rows, PAGES_SCHEMA), is_bad=F.col("spam")
    )
    assert_same_rows(
        classified_df.select("template", "purity", "verdict").collect(),
        [("/post/{n}", 2 / 3, "allow")] * 300,
    )


def test_handles_edge_case_urls(spark):
    deep_path = "/x" * 5000
    expected = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.net/en/", "", "", None),
        (
            "HTTP://WWW.Example.NET/en/A?u=://b/#c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/"),
        ("http://example.net?/en/", "example.net", "", None),
        ("http://example.net:80/", "example.net:80", "/", None),
        ("http://É.org/fr/\n#", "É.org", "/fr/\n", "org/fr/"),
        (f"http://internet{deep_path}", "internet", deep_path, None),
    ] * 2
    pages_df = with_conflicting_columns(
        table(spark, [(None, url) for url, *_ in expected], PAGES_SCHEMA)
    )
    classified_df = classify_urls(
        pages_df.withColumn("host", F.lit(1)),
        URL_RULES,
        settings=TemplateSettings(max_depth=2),
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule").collect(), expected
    )
    assert {row.verdict for row in classified_df.filter("rule IS NULL").collect()} == {
        "allow"
    }
    assert_conflicting_columns_preserved(classified_df)


def test_handles_empty_input(spark):
    assert classify_urls(table(spark, [], PAGES_SCHEMA), URL_RULES).isEmpty()
