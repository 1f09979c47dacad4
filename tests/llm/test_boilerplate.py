"""Tests for per-site boilerplate removal and host and text extraction on synthetic pages."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from shelfrank.llm import queries, web_pages
from shelfrank.llm.boilerplate import drop_site_boilerplate
from tests.llm.corpus import collect_sorted_by_doc_id, load_sample_rows, table

PAGES_SCHEMA = "doc_id bigint, host string, text string"


def test_boilerplate_is_detected_per_site(spark):
    shop = [f"menu\nitem {i}\n" + " sale\r\n" * (i < 5) for i in range(10)]
    shop[0] += "echo\n" * 9
    blog = [f"post {i}" + "\n\nmenu" * (i < 3) for i in range(10)]
    sites = {"shop": shop, "blog": blog, "tiny": ["menu"] * 2, None: ["menu"] * 4}
    pages = [(host, text) for host, texts in sites.items() for text in texts]
    pages_df = table(spark, [(i, *page) for i, page in enumerate(pages)], PAGES_SCHEMA)
    actual = collect_sorted_by_doc_id(
        drop_site_boilerplate(pages_df, 0.5), "clean_text", "n_lines", "n_dropped"
    )
    assert actual[0] == ("item 0\nsale" + "\necho" * 9, 12, 1)
    assert actual[9:11] == [("item 9", 2, 1), ("post 0\nmenu", 2, 0)]
    assert actual[20:] == [("menu", 1, 0)] * 6


def test_random_sites_match_brute_force(spark):
    rng = random.Random(0)
    pages = [
        (rng.choice("aaabc"), [str(int(rng.paretovariate(0.6))) for _ in range(i % 7)])
        for i in range(300)
    ]
    page_counts = Counter(host for host, _ in pages)
    line_counts = Counter((host, line) for host, lines in pages for line in set(lines))
    boilerplate = {
        key
        for key, n in line_counts.items()
        if n >= 3 and n / page_counts[key[0]] > 0.05
    }
    expected = [
        "\n".join(x for x in lines if (host, x) not in boilerplate)
        for host, lines in pages
    ]
    rows = [(i, host, "\n".join(lines)) for i, (host, lines) in enumerate(pages)]
    result = drop_site_boilerplate(table(spark, rows, PAGES_SCHEMA))
    assert collect_sorted_by_doc_id(result, "clean_text") == expected


def test_extracts_host_and_visible_text(spark):
    expected_hosts = {
        "HTTPS://me@WWW.Example.org:8080/a?b=//c": "example.org",
        "//m.example.org#top": "m.example.org",
        "http://[::1]/": "[::1]",
        "not a url": None,
        None: None,
    }
    html = '<p>a<b>b</b> &amp;lt; 1 < 2<script>x="</p>"</script><!-- <p> --><BR/>c<style>unclosed'
    columns = [
        web_pages.extract_host(lit(url).cast("string")) for url in expected_hosts
    ]
    actual = (
        spark.range(1)
        .select(*columns, web_pages.extract_visible_text(lit(html)))
        .first()
    )
    assert list(actual) == [*expected_hosts.values(), "\nab &lt; 1 < 2\nc"]


def test_decodes_character_references_once_and_preserves_malformed_ones(spark):
    malformed = " R&D; &amp &#0; &#xD800; &#99999999; &&"
    text = web_pages.extract_visible_text(
        lit(f"&copy;&#233;&#x1F600;&amp;#38;{malformed}")
    )
    assert spark.range(1).select(text).first()[0] == f"©é😀&#38;{malformed}"


def test_drops_a_minority_of_lines_from_sample_pages(spark, folders):
    pages = queries.pages_without_boilerplate(spark, folders["large"]).collect()
    assert len(pages) == len(load_sample_rows(folders["large"], "pages"))
    assert (
        0
        < sum(page.n_dropped for page in pages)
        < 0.3 * sum(page.n_lines for page in pages)
    )
    assert not any("</" in page.clean_text for page in pages)
