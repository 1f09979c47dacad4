"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each step, every node selects as its leader the node with the smallest hash among itself and its
neighbours, and edges are rewritten to connect those leaders. The graph shrinks by a constant factor
regardless of its shape, so a long chain takes a logarithmic number of steps and no task has to hold
a whole component. The first steps compare ids instead of hashes, which immediately contracts a star
centred on its smallest node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from shelfrank.operators.joins import ROW_BYTES, skew_join, size_aware_join
from shelfrank.session import materialize

STEPS_BY_ID = 2


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``smallest`` node and the ``size`` of its component.

    ``edges`` are undirected pairs ``(a, b)`` with no self-loops.
    """
    steps = []
    edges = materialize(edges)
    while n_edges := edges.count():
        leaders = materialize(_select_leaders(edges, salt=len(steps)))
        # Each edge has two endpoints, which bounds the number of nodes that have a leader.
        steps.append((leaders, 2 * n_edges * ROW_BYTES))
        for endpoint in ("a", "b"):
            edges = _replace_with_leaders(edges, endpoint, *steps[-1])
        contracted_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(contracted_edges.distinct())

    labelled = nodes.selectExpr("node", "node AS component")
    for step in steps:
        labelled = _replace_with_leaders(labelled, "component", *step)
    labelled = materialize(labelled)
    component_stats = labelled.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    return skew_join(labelled, component_stats, "component").drop("component")


def _select_leaders(edges: DataFrame, salt: int) -> DataFrame:
    def priority_expr(node: str) -> str:
        return node if salt < STEPS_BY_ID else f"xxhash64({salt}, {node})"

    candidate_expr = f"if({priority_expr('a')} < {priority_expr('b')}, a, b) AS choice"
    candidates = edges.selectExpr("explode(array(a, b)) AS follower", candidate_expr)
    return candidates.groupBy("follower").agg(
        expr(f"min_by(choice, {priority_expr('choice')}) AS leader")
    )


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, leaders_bytes: int
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    keyed = leaders.withColumnRenamed("follower", column)
    joined = size_aware_join(df, keyed, column, leaders_bytes, "left")
    return joined.withColumn(column, coalesce("leader", column)).drop("leader")
