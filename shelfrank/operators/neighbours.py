"""Read stored similarity lists, compare them with a model and upsert new edges.

A product's neighbours are the ids that have a finite score in its list. For duplicate ids, the
last finite score is the similarity. Edges are directed and need not be symmetric.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
)

from shelfrank.defaults import MIN_EVIDENCE_SIM, SUBSTITUTE_SIM
from shelfrank.functions.numbers import is_above, is_finite
from shelfrank.operators import dense_similarity
from shelfrank.operators.components import connected_components
from shelfrank.operators.joins import skew_join, spread
from shelfrank.operators.lists import collect_sorted, explode_recs
from shelfrank.operators.ratings import get_distinct_ids

EDGE_KEY = ["product_id", "other_id"]


def explode_edges(similarity_lists: DataFrame) -> DataFrame:
    """Return one ``(product_id, other_id, sim)`` row per product and neighbour."""
    # Shuffle once before exploding, so that later grouping by product needs no further shuffle.
    entries = spread(similarity_lists, "product_id").select(
        "product_id", posexplode("recs")
    )
    return (
        entries.selectExpr(
            "product_id", "pos", "col.product_id AS other_id", "col.score"
        )
        .filter(isnotnull("other_id") & is_finite("score"))
        .groupBy(*EDGE_KEY)
        .agg(max_by("score", "pos").alias("sim"))
    )


def upsert_edges(similarity_lists: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Upsert ``new_edges`` into the lists' edges (see :func:`explode_edges`), flagged by ``is_added``.

    Both inputs are shuffled once, by product, so later grouping by product needs no further shuffle.
    """
    existing = similarity_lists.select(
        "product_id", "recs", lit(False).alias("is_added")
    )
    combined = existing.unionByName(
        new_edges.withColumn("is_added", lit(True)), allowMissingColumns=True
    )
    return (
        spread(combined, "product_id")
        .select(*EDGE_KEY, "sim", "is_added", posexplode_outer("recs"))
        .withColumn("other_id", coalesce("other_id", "col.product_id"))
        .withColumn("sim", coalesce("sim", "col.score"))
        .filter(isnotnull("other_id") & is_finite("sim"))
        .groupBy(*EDGE_KEY)
        .agg(
            expr("coalesce(max(sim) FILTER (WHERE is_added), max_by(sim, pos)) AS sim"),
            F.max("is_added").alias("is_added"),
        )
    )


def build_ranked_lists(edges: DataFrame) -> DataFrame:
    """Collect edges into ``(product_id, recs)``, sorted by descending similarity, then ascending id."""
    recs = collect_sorted("(other_id AS product_id, sim AS score)", by="-sim")
    return edges.groupBy("product_id").agg(recs.alias("recs"))


def explode_ranked_pairs(lists: DataFrame) -> DataFrame:
    """Explode lists that are already cleaned and sorted into ``(product_id, other_id, sim, pos)``."""
    entries = explode_recs(lists.withColumnRenamed("product_id", "owner"), "owner")
    return entries.selectExpr(
        "owner AS product_id", "product_id AS other_id", "score AS sim", "pos"
    )


def add_reverse_pairs(pairs: DataFrame, condition: str, value_expr: str) -> DataFrame:
    """Return every pair with its ``value_expr``, plus the reversed pair where ``condition`` holds."""
    bidirectional = pairs.selectExpr(
        f"stack(2, product_id, other_id, true, other_id, product_id, {condition})"
        " AS (product_id, other_id, is_wanted)",
        value_expr,
    )
    return bidirectional.filter("is_wanted").drop("is_wanted")


def measure_similarity_drift(
    similarity_lists: DataFrame, vectors: DataFrame, min_sim: float = MIN_EVIDENCE_SIM
) -> DataFrame:
    """Measure how far each list's scores are from the cosine similarities of the product ``vectors``."""
    compared = dense_similarity.with_cosine(
        explode_edges(similarity_lists), vectors, *EDGE_KEY, name="new_sim"
    )
    abs_diff = expr("abs(sim - new_sim)")
    crossed_threshold = is_above("sim", min_sim) != is_above("new_sim", min_sim)
    drift_stats = compared.groupBy("product_id").agg(
        count("*").alias("n_neighbours"),
        count("new_sim").alias("n_compared"),
        avg(abs_diff).alias("mean_gap"),
        F.max(abs_diff).alias("max_gap"),
        count_if(crossed_threshold).alias("n_crossed"),
    )
    all_lists = similarity_lists.select("product_id").join(
        drift_stats, "product_id", "left"
    )
    return all_lists.fillna(0, ["n_neighbours", "n_compared", "n_crossed"])


def find_new_product_pairs(
    similarity_lists: DataFrame, vectors: DataFrame, min_sim: float = MIN_EVIDENCE_SIM
) -> DataFrame:
    """Return edges above ``min_sim``, in both directions, between products with no list and all others."""
    existing_ids = similarity_lists.select("product_id")
    new_vectors = vectors.join(existing_ids, "product_id", "left_anti")
    outgoing_edges = dense_similarity.pairs_above(new_vectors, vectors, min_sim)
    # Pairs of two new products already appear in both directions, so only the rest are reversed.
    existing_flags = existing_ids.selectExpr("product_id AS other_id", "true AS is_old")
    return add_reverse_pairs(
        skew_join(outgoing_edges, existing_flags, "other_id", "left"), "is_old", "sim"
    )


def upsert_similarity_lists(
    similarity_lists: DataFrame, new_edges: DataFrame
) -> DataFrame:
    """Upsert ``new_edges`` and return only the affected lists. A new edge replaces a stored one."""
    affected_lists = similarity_lists.join(
        get_distinct_ids(new_edges, "product_id"), "product_id", "left_semi"
    )
    return build_ranked_lists(upsert_edges(affected_lists, new_edges))


def find_product_families(
    similarity_lists: DataFrame, min_sim: float = SUBSTITUTE_SIM
) -> DataFrame:
    """Return ``(product_id, family_id, family_size)`` for each product that has a list.

    Two products are linked if their similarity exceeds ``min_sim`` in both directions. A family is
    a connected component of that graph, identified by its smallest product id.
    """
    mutual_edges = (
        explode_edges(similarity_lists)
        .filter(col("sim") > min_sim)
        .groupBy(least(*EDGE_KEY).alias("a"), greatest(*EDGE_KEY).alias("b"))
        .count()
        .filter("count = 2")
    )
    nodes = similarity_lists.selectExpr("product_id AS node")
    return connected_components(nodes, mutual_edges.select("a", "b")).selectExpr(
        "node AS product_id", "smallest AS family_id", "size AS family_size"
    )
