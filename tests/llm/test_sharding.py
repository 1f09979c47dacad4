"""Test that shards are balanced and stratified by source, regardless of input partitioning."""

import zlib
from collections import Counter

import pyarrow.parquet as pq

from shelfrank.llm import queries
from shelfrank.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import load_sample_rows
from tests.support import rows


def assert_balanced_and_stratified(assignments, n_shards):
    sizes = Counter(row.shard for row in assignments)
    sources = Counter(row.source for row in assignments)
    assert (
        sizes.keys() == set(range(n_shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    expected_slots = {
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    }
    assert {(row.shard, row.slot) for row in assignments} == expected_slots
    counts = Counter((row.shard, row.source) for row in assignments)
    assert all(
        abs(counts[k, s] - n / n_shards) < 3 for k in sizes for s, n in sources.items()
    )


def test_sharding_is_deterministic_given_rows_and_seed(spark, tmp_path):
    source = "CASE WHEN id < 600 THEN 'big' WHEN id < 900 THEN 'mid' WHEN id < 990 THEN '' END"
    docs = spark.range(1_003).selectExpr("id AS doc_id", f"{source} AS source")
    sharded = assign_shards(docs, 7)
    assert_balanced_and_stratified(sharded.collect(), 7)
    assert rows(assign_shards(docs.repartition(3), 7)) == rows(sharded)
    assert rows(assign_shards(docs, 7, seed=1)) != rows(sharded)

    write_shards(sharded, str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=3").glob("*.parquet"))
    assert [slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()] == [
        *range(144)
    ]


def test_heavily_duplicated_row_is_distributed_across_all_shards(spark):
    docs = spark.range(1_200).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'web' AS source"
    )
    assignments = assign_shards(docs, 4).collect()
    assert len(assignments) == 1_200
    assert_balanced_and_stratified(assignments, 4)
    assert all(
        60 < n < 140
        for n in Counter(r.shard for r in assignments if r.doc_id == 0).values()
    )


def test_splits_sample_into_forty_shards(spark, folders):
    assignments = queries.shard_assignments(spark, folders["sample"]).collect()
    assert_balanced_and_stratified(assignments, 40)
    texts = {
        d["doc_id"]: d["text"].encode()
        for d in load_sample_rows(folders["sample"], "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in assignments) == expected
