"""Line deduplication by site-relative frequency.

Menus, banners and footers repeat across many pages of a site. The same line can be real content
on a site where it appears once, so line frequency is measured against each host's page count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    posexplode,
    size,
    split,
    transform,
    trim,
)

from shelfrank.llm.expressions import indices, let
from shelfrank.llm.rows import (
    pack_input_row,
    checkpoint,
    content_key,
    null_to_empty,
    unpack_input_row,
)
from shelfrank.operators.joins import skew_join

LINE_PADDING = " \t\x0b\x0c\r"


def drop_site_boilerplate(
    pages: DataFrame, max_ratio: float = 0.05, min_pages: int = 3
) -> DataFrame:
    """Drop the lines that appear on more than ``max_ratio`` of their host's pages.

    ``pages`` must have ``host`` and ``text``. Adds ``clean_text`` (the remaining lines in order),
    ``n_lines`` and ``n_dropped``. Lines are trimmed, and blank lines are discarded without being
    counted. A line counts once per page and is never dropped if it appears on fewer than
    ``min_pages`` pages, so small sites keep their content.

    Null text is treated as empty. A page with a null host keeps all of its lines. Duplicate rows
    count as separate pages, and a line exactly at ``max_ratio`` is kept.

    Counts are pre-aggregated before each shuffle. Texts are shuffled once, by page, not by host.
    """
    host_key = content_key(col("host").cast("string"))
    keyed_pages = pack_input_row(
        pages,
        host_key=host_key,
        page_key=content_key(concat(host_key, null_to_empty().cast("binary"))),
        lines=_split_lines(null_to_empty()),
    )
    page_line_keys = checkpoint(
        keyed_pages.filter("host_key IS NOT NULL").select(
            "host_key", "page_key", transform("lines", content_key).alias("line_keys")
        )
    )
    line_positions = page_line_keys.select(
        "host_key", "page_key", posexplode("line_keys").alias("line_no", "line_key")
    )
    boilerplate = _find_frequent_lines(page_line_keys, max_ratio, min_pages)
    dropped_lines = (
        skew_join(line_positions, boilerplate, ["host_key", "line_key"], "left_semi")
        .groupBy("page_key")
        .agg(collect_set("line_no").alias("dropped"))
    )

    dropped_line_nos = coalesce("dropped", array())

    def build_clean_text(lines: Column) -> Column:
        kept_line_nos = array_except(indices(size(lines)), dropped_line_nos)
        return array_join(
            transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return unpack_input_row(
        skew_join(keyed_pages, dropped_lines, "page_key", "left"),
        clean_text=let(col("lines"), build_clean_text),
        n_lines=size("lines").cast("bigint"),
        n_dropped=size(dropped_line_nos).cast("bigint"),
    )


def _split_lines(text: Column) -> Column:
    trimmed = transform(split(text, "\n"), lambda line: trim(line, lit(LINE_PADDING)))
    return array_remove(trimmed, "")


def _find_frequent_lines(
    page_line_keys: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    host_page_counts = page_line_keys.groupBy("host_key").agg(
        count("*").alias("site_pages")
    )
    line_counts = (
        page_line_keys.select(
            "host_key", explode(array_distinct("line_keys")).alias("line_key")
        )
        .groupBy("host_key", "line_key")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    return (
        skew_join(line_counts, host_page_counts, "host_key")
        .filter(col("pages") / col("site_pages") > max_ratio)
        .select("host_key", "line_key")
    )
