"""End-to-end pipeline test on a synthetic corpus that exercises every stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import replace_words, generate_random_text, table


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = [generate_random_text(i, 100) for i in range(90)]
    item = generate_random_text("item", 30)
    texts[1] = texts[1].replace(" ", "### ")
    texts[2] = "too short"
    texts[4], texts[5] = texts[3], replace_words(texts[3], [50])
    texts[6] = f"{texts[6]} {replace_words(item, [9, 20])}"
    # The first of these two near-duplicates fails the quality rules, so the second is retained.
    texts[7] = f"{texts[8]} {'#' * 99}"
    docs = [(i, text, "en", "abc"[i % 3]) for i, text in enumerate(texts)]
    table(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    items = table(spark, [(0, item)], "item_id bigint, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    output_rows = result.collect()
    id_counts = Counter(row.doc_id for row in output_rows)
    assert (
        not id_counts.keys() & {1, 2, 4, 5, 6, 7}
        and id_counts[3] == 2
        and id_counts[8] >= 1
    )
    # 84 documents remain. Source a's 29 appear twice each; b and c split the other 68 rows 1:2.
    assert Counter(row.source for row in output_rows) == {"a": 58, "b": 23, "c": 45}
    assert len({(row.shard, row.slot) for row in output_rows}) == 126
    assert {row.shard for row in output_rows} == set(range(40))
    assert all(row.text == texts[row.doc_id] for row in output_rows)
