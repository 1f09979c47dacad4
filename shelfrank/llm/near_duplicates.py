"""Near-duplicate detection using a chosen-path join (Christiani, Pagh and Sivertsen, 2018).

Texts are recursively partitioned by a random tree. Each node samples a few MinHash tokens and has
one child per token value, so similar texts tend to land in the same node. Small nodes are compared
by brute force, first on their tokens and then on their full shingle sets. Enough independent trees
are built to reach the target recall.

Spark expands the top of all trees one level at a time. A node that fits in a few tasks is split
into tiles, and each task searches the subtree for its tile. A larger node is *oversized* and is
branched in Spark. Branching can't split a large cluster of near-duplicates, so random chunks of an
oversized node are searched too. This merges the cluster into one known *group*, whose members need
no further comparison with each other. At the next level, only texts outside that group count
towards the node's size.

Candidate pairs are never materialised as rows: tasks emit connected sets of candidates, and
verification returns only the edges that span them.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    inline,
    lit,
    sort_array,
    struct,
)

from shelfrank.llm.bitmaps import might_contain
from shelfrank.llm.kernels import chosen_path
from shelfrank.llm.kernels.chosen_path import Forest
from shelfrank.llm.rows import (
    pack_input_row,
    checkpoint,
    content_key,
    deduplicate_texts,
    null_to_empty,
    unpack_input_row,
)
from shelfrank.operators.components import connected_components
from shelfrank.operators.joins import skew_join
from shelfrank.operators.ranking import top_n_per_group, with_global_row_number
from shelfrank.session import create_empty_df

# A text's load is its shingle count, with MIN_LOAD as a lower bound. A tile is two chunks, so it
# holds at most about a thousand texts and a million shingles.
MIN_LOAD = 1024
CHUNK_LOAD = 512 * MIN_LOAD
# A node is oversized if the members outside its largest group fill more chunks than this. Roots
# have a lower limit because a root may be a single cluster that hasn't been detected yet.
MAX_OUTER_CHUNKS = 8
MAX_ROOT_CHUNKS = 2
# Number of oversized nodes in which a text is assigned to a random chunk. Two are enough to
# connect the chunks transitively.
SHORTCUT_TILES = 2


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``threshold``.

    Each ``text`` is represented as a set of ``shingle_words``-word shingles, with ASCII letters
    lowercased; a shorter text forms a single shingle. Every match is verified on the full sets.
    A pair exactly at the threshold is found with probability at least ``recall``, and more similar
    pairs with higher probability. Adds ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in
    the connected component) and ``kept`` (whether the row is that document).

    Texts that are null or have no words never match. Matching uses only the text, so duplicate
    rows get identical results. Null ids sort last, and if several texts in a component share its
    minimum id, only one of them is kept.
    """
    forest = Forest.for_recall(recall, threshold, shingle_words, seed)
    texts = _sketch_distinct_texts(docs, forest)
    groups = _cluster_texts(docs, texts, forest)

    first_ids = texts.selectExpr("id AS group", "first_id AS component_id")
    components = checkpoint(
        texts.join(skew_join(groups, first_ids, "group"), "id", "left").selectExpr(
            "text_key",
            "n_shingles",
            "coalesce(component_id, first_id) AS component_id",
            "coalesce(group, id) = id AS is_first_text",
        )
    )
    keyed = pack_input_row(
        docs, text_key=content_key(null_to_empty()), own_id=col("doc_id")
    )
    component_id = expr("if(n_shingles = 0, own_id, component_id)")
    return unpack_input_row(
        skew_join(keyed, components, "text_key", "left"),
        "n_shingles",
        component_id=component_id,
        kept=col("is_first_text") & component_id.eqNullSafe(col("own_id")),
    )


def _sketch_distinct_texts(docs: DataFrame, forest: Forest) -> DataFrame:
    """Return one sketch per distinct text, with a sequential ``id`` ordered by ``first_id``."""
    sketch_udf = arrow_udf(
        lambda batch: forest.sketch(batch),
        "n_shingles bigint, roots array<bigint>, tokens binary",
    )
    sketched = docs.select(
        content_key(null_to_empty()).alias("text_key"),
        "doc_id",
        sketch_udf(null_to_empty()).alias("sketch"),
    )
    deduplicated = sketched.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), first("sketch").alias("sketch")
    )
    flattened = checkpoint(deduplicated.select("text_key", "first_id", "sketch.*"))
    return with_global_row_number(
        flattened, [asc_nulls_last("first_id"), "text_key"], "id"
    )


def _cluster_texts(docs: DataFrame, texts: DataFrame, forest: Forest) -> DataFrame:
    """Return the ``id`` of every matched text, with its component's minimum id as ``group``."""
    tokens = texts.select("id", "tokens")
    branch_udf = arrow_udf(
        lambda nodes, text_tokens: forest.branch(nodes, text_tokens), "array<bigint>"
    )
    groups = create_empty_df(docs.sparkSession, "id bigint, group bigint")
    load_expr = f"greatest(n_shingles, {MIN_LOAD}) AS load"
    members = _drop_singletons(
        texts.selectExpr("explode(roots) AS node", "id", load_expr)
    )
    unverified = []
    for depth in range(chosen_path.MAX_DEPTH + 1):
        grouped = skew_join(members, groups, "id", "left")
        members = checkpoint(
            _assign_chunks(grouped.withColumn("group", coalesce("group", "id")))
        )
        max_chunks = MAX_OUTER_CHUNKS if depth else MAX_ROOT_CHUNKS
        is_oversized = lit(depth < chosen_path.MAX_DEPTH) & (
            col("n_outer") > max_chunks
        )
        oversized = members.filter(is_oversized)
        tiles = _replicate_to_tiles(members.filter(~is_oversized)).unionByName(
            _assign_shortcut_tiles(oversized)
        )
        candidates = checkpoint(
            _gathered(skew_join(tiles, tokens, "id"), "tokens")
            .mapInArrow(
                partial(forest.search, depth=depth),
                "node bigint, id bigint, group bigint, load bigint",
            )
            .distinct()
        )
        unverified.append(candidates)
        # Verification rereads the texts, so defer it to the end unless the next level needs it.
        is_last_level = oversized.isEmpty()
        if is_last_level or _has_large_cluster(candidates):
            pending = reduce(DataFrame.union, unverified).distinct()
            groups = _merge_groups(
                groups, _verify_candidates(pending, docs, texts, forest)
            )
            unverified.clear()
        if is_last_level:
            break
        members = checkpoint(
            skew_join(oversized, tokens, "id").select(
                explode(branch_udf("node", "tokens")).alias("node"), "id", "load"
            )
        )
    return groups


def _drop_singletons(members: DataFrame) -> DataFrame:
    """Drop single-text nodes. Most roots are singletons, so this greatly shrinks later stages."""
    shared_nodes = members.groupBy("node").count().filter("count > 1")
    return checkpoint(skew_join(members, shared_nodes, "node", "left_semi"))


def _assign_chunks(members: DataFrame) -> DataFrame:
    """Assign each member to a ``chunk`` of its node, dropping nodes that contain only one group.

    Members of the node's largest group are *inner* and the rest are *outer*. Outer members occupy
    the first ``n_outer`` of the node's ``n_chunks`` chunks.
    """
    node_stats = (
        members.groupBy("node", "group")
        .agg(F.sum("load").alias("load"))
        .groupBy("node")
        .agg(
            F.sum("load").alias("total"),
            F.max(struct("load", "group")).alias("largest"),
        )
        .filter("total > largest.load")
        .selectExpr(
            "node",
            "largest.group AS inner_group",
            f"ceil((total - largest.load) / {CHUNK_LOAD}) AS n_outer",
            f"ceil(largest.load / {CHUNK_LOAD}) AS n_inner",
        )
    )
    return skew_join(members, node_stats, "node").selectExpr(
        *members.columns,
        "n_outer",
        "n_outer + n_inner AS n_chunks",
        "group = inner_group AS is_inner",
        """if(group = inner_group,
              n_outer + pmod(xxhash64(node, id), n_inner),
              pmod(xxhash64(node, id), n_outer)) AS chunk""",
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate members to one ``tile`` per chunk pair of their node, except inner-inner pairs."""
    other_chunks = "sequence(0, if(is_inner, n_outer, n_chunks) - 1)"
    paired = members.selectExpr("*", f"explode({other_chunks}) AS other").filter(
        "other != chunk"
    )
    return paired.withColumn("tile", sort_array(array("chunk", "other"))).drop("other")


def _assign_shortcut_tiles(oversized: DataFrame) -> DataFrame:
    """Assign each text a random ``tile`` in its smallest (most selective) oversized nodes."""
    selected = top_n_per_group(
        oversized, ["id"], ["n_outer", "node"], SHORTCUT_TILES
    ).drop("pos")
    return selected.withColumn("tile", expr("array(chunk % n_outer)"))


def _gathered(tiles: DataFrame, payload: str) -> DataFrame:
    """Aggregate to one row per tile. Outer members sort first so trees pick the same leaders."""
    member = struct("is_inner", "id", "group", "load", payload)
    return tiles.groupBy("node", "tile").agg(
        sort_array(collect_list(member)).alias("members"), F.sum("load").alias("load")
    )


def _has_large_cluster(candidates: DataFrame) -> bool:
    sizes = candidates.groupBy("node").count()
    return not sizes.filter(col("count") * MIN_LOAD > CHUNK_LOAD / 2).isEmpty()


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, texts: DataFrame, forest: Forest
) -> DataFrame:
    """Verify each node's candidates on full shingle sets and return group edges ``(a, b)``."""
    assignments = checkpoint(
        _replicate_to_tiles(_assign_chunks(candidates))
        .groupBy("id")
        .agg(
            collect_list(struct("node", "tile", "is_inner", "group", "load")).alias(
                "places"
            )
        )
        .join(texts.select("id", "text_key"), "id")
    )
    candidate_texts = deduplicate_texts(
        docs.filter(
            might_contain(content_key(null_to_empty()), assignments, "text_key")
        )
    )
    tiles = assignments.join(candidate_texts, "text_key").select(
        "id", "text", inline("places")
    )
    return checkpoint(
        _gathered(tiles, "text").mapInArrow(forest.confirm, "a bigint, b bigint")
    )


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    edges = edges.union(groups.filter("group != id").select("group", "id")).distinct()
    vertices = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    components = connected_components(vertices, edges)
    return checkpoint(components.selectExpr("node AS id", "smallest AS group"))
