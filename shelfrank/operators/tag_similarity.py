"""Exact top-k product similarity by tags, without a full self-join on tag.

Tags are weighted by inverse document frequency (IDF) and compared by cosine similarity. Products
with identical vectors are deduplicated into one tag set (``kind``), which is searched once. With
tags ordered rarest first, the suffix norm (``rest``) at a tag is the vector's norm from that tag
onwards. The product of two vectors' suffix norms at their first shared tag is an upper bound on
their similarity.

Each tag's posting list is sorted by suffix norm and split into chunks. Every tag set first probes
the head of each of its posting lists to establish a top-k threshold. It then probes only the chunks
whose upper bound reaches that threshold. A probe returns only its top matches, never all pairs.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    sort_array,
    sqrt,
    struct,
    transform,
)

from shelfrank.defaults import LIST_SIZE
from shelfrank.functions.numbers import hash_bucket, rank_key
from shelfrank.kernels.tags import KIND_PAIRS_SCHEMA, find_top_tag_matches
from shelfrank.operators import catalog
from shelfrank.operators.joins import skew_join, spread
from shelfrank.operators.lists import collect_sorted
from shelfrank.operators.ranking import top_n_per_group, with_global_row_number
from shelfrank.session import materialize

# Each task compares one chunk of postings with one block of probes.
POSTINGS_PER_CHUNK = 1_024
PROBES_PER_BLOCK = 4_096
# Added to upper bounds so that floating-point rounding can't prune a valid match.
BOUND_TOLERANCE = 1e-12


def find_similar_by_tags(
    products: DataFrame, limit: int = LIST_SIZE, chunk_size: int = POSTINGS_PER_CHUNK
) -> DataFrame:
    """Return ``(product_id, pos, other_id, sim)`` for each product's top matches with ``sim > 0``."""
    # Keep one extra candidate, since a tag set's list may include the query product itself.
    n_candidates = limit + 1
    vectors = materialize(
        _build_normalized_tag_vectors(materialize(catalog.tags(products)))
    )
    tag_sets = materialize(
        top_n_per_group(vectors, ["vector"], ["product_id"], n_candidates)
        .groupBy("vector")
        .agg(
            expr("bigint(min(product_id)) AS kind"),
            collect_list("product_id").alias("ids"),
        )
    )
    members = tag_sets.selectExpr("kind AS other_kind", "explode(ids) AS other_id")
    neighbors = skew_join(
        _find_nearest_tag_sets(tag_sets, n_candidates, chunk_size),
        members,
        "other_kind",
    )
    neighbor_lists = (
        top_n_per_group(
            neighbors, ["kind"], [rank_key("sim").desc(), "other_id"], n_candidates
        )
        .groupBy("kind")
        .agg(collect_sorted("(other_id, sim)").alias("others"))
        .join(tag_sets, "kind")
    )
    exclude_self_sql = (
        f"slice(filter(others, other -> other.other_id != product_id), 1, {limit})"
    )
    entries = skew_join(vectors, neighbor_lists, "vector").selectExpr(
        "product_id", f"posexplode({exclude_self_sql})"
    )
    return entries.selectExpr("product_id", "pos + 1 AS pos", "col.*")


def _build_normalized_tag_vectors(tags: DataFrame) -> DataFrame:
    """Build each product's normalized ``vector`` of ``(holders, tag, weight)``, rarest tag first.

    ``holders`` is the tag's document frequency. Tags shared by all products have zero weight, and
    tags unique to one product contribute only to the norm.
    """
    n_products = tags.select("product_id").distinct().count()
    tag_counts = (
        tags.groupBy("tag")
        .agg(count("*").alias("holders"))
        .filter(f"holders < {n_products}")
    )
    weighted = skew_join(tags, tag_counts, "tag").selectExpr(
        "*", f"ln({n_products} / holders) AS weight"
    )
    # Decimal sums are exact and order-independent, so identical vectors get identical norms.
    raw_vectors = weighted.groupBy("product_id").agg(
        expr("sqrt(sum(CAST(weight * weight AS decimal(38, 28)))) AS length"),
        expr(
            "collect_list((holders, tag, weight)) FILTER (WHERE holders > 1) AS shared"
        ),
    )
    normalized = transform(
        sort_array("shared"),
        lambda x: x.withField("weight", x["weight"] / col("length")),
    )
    return raw_vectors.filter("size(shared) > 0").select(
        "product_id", normalized.alias("vector")
    )


def _find_nearest_tag_sets(
    tag_sets: DataFrame, limit: int, chunk_size: int
) -> DataFrame:
    """Return ``(kind, other_kind, sim)`` for each tag set's nearest neighbors, including itself."""
    suffix_window = Window.partitionBy("kind").orderBy(desc("holders"), desc("tag"))
    suffix_norms = tag_sets.select("kind", inline("vector")).select(
        "kind",
        "tag",
        sqrt(F.sum(expr("weight * weight")).over(suffix_window)).alias("rest"),
    )
    postings = with_global_row_number(suffix_norms, ["tag", desc("rest"), "kind"])
    postings = postings.withColumn("chunk", expr(f"pos div {chunk_size}"))
    is_head = col("first") - F.min("first").over(Window.partitionBy("tag")) < limit
    chunk_stats = materialize(
        postings.groupBy("tag", "chunk")
        .agg(
            F.max("rest").alias("top"),
            F.min("kind").alias("least"),
            F.min("pos").alias("first"),
        )
        .withColumn("is_head", is_head)
    )

    def select_top_matches(pairs: DataFrame) -> DataFrame:
        distinct_pairs = pairs.repartition("kind").distinct()
        return top_n_per_group(
            distinct_pairs, ["kind"], [rank_key("sim").desc(), "other_kind"], limit
        )

    query_tags = postings.select("kind", "tag", "rest")
    head_probes = skew_join(query_tags, chunk_stats.filter("is_head"), "tag")
    head_matches = materialize(
        select_top_matches(
            _probe_posting_chunks(head_probes, postings, tag_sets, limit)
        )
    )
    thresholds = head_matches.filter(col("pos") == limit).drop("pos")
    threshold_key = struct(rank_key("sim"), -col("other_kind"))
    upper_bound = rank_key(expr(f"rest * top + {BOUND_TOLERANCE}"))

    tail_chunks = chunk_stats.filter("NOT is_head")
    max_tail_norms = tail_chunks.groupBy("tag").agg(F.max("top").alias("top"))
    candidate_tags = skew_join(
        query_tags.join(thresholds, "kind"), max_tail_norms, "tag"
    ).filter(upper_bound >= rank_key("sim"))
    can_beat_threshold = struct(upper_bound, -col("least")) > threshold_key
    tail_probes = skew_join(candidate_tags.drop("top"), tail_chunks, "tag").filter(
        can_beat_threshold
    )
    return select_top_matches(
        head_matches.drop("pos").union(
            _probe_posting_chunks(tail_probes, postings, tag_sets, limit)
        )
    ).drop("pos")


def _probe_posting_chunks(
    probes: DataFrame, postings: DataFrame, tag_sets: DataFrame, limit: int
) -> DataFrame:
    """Return the top matches within the probed chunk for each ``(kind, chunk)`` probe."""

    def match_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return find_top_tag_matches(queries, candidates, limit)

    probes = materialize(probes.select("kind", "chunk").distinct())
    block_counts = probes.groupBy("chunk").agg(
        expr(f"int(ceil(count(*) / {PROBES_PER_BLOCK})) AS blocks")
    )

    def group_by_block(df: DataFrame, block: Column) -> GroupedData:
        joined = skew_join(df.join(tag_sets, "kind"), block_counts, "chunk")
        blocked = joined.select("chunk", block.alias("block"), "kind", "vector")
        # Re-alias the columns to avoid self-join ambiguity, as both sides derive from tag_sets.
        return spread(blocked.toDF(*blocked.columns), "chunk", "block").groupBy(
            "chunk", "block"
        )

    probe_groups = group_by_block(probes, hash_bucket(col("blocks"), "kind"))
    all_blocks = expr("explode(sequence(0, blocks - 1))")
    posting_groups = group_by_block(
        postings.select("kind", "chunk").distinct(), all_blocks
    )
    return probe_groups.cogroup(posting_groups).applyInArrow(
        match_block, KIND_PAIRS_SCHEMA
    )
