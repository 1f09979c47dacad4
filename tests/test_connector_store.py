"""Tests for jobs on a connector that identifies tables by options, as document stores do."""

import json
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from shelfrank import cli
from shelfrank.sources import tables
from tests import shop
from tests.support import rows


class FakeDocuments(WriterCommitMessage):
    def __init__(self, documents):
        self.documents = documents


class FakeCollection(DataSourceReader, DataSourceWriter):
    """Reader and writer for a fake document store that keeps each collection in one JSON file."""

    def __init__(self, options, schema):
        self.path = Path(options["database"], options["collection"])
        self.fields = schema.names

    def read(self, partition):
        for document in json.loads(self.path.read_text()) if self.path.exists() else []:
            yield tuple(document[field] for field in self.fields)

    def write(self, iterator):
        return FakeDocuments([row.asDict(recursive=True) for row in iterator])

    def commit(self, messages):
        self.path.write_text(
            json.dumps([d for message in messages for d in message.documents])
        )


class DocumentStore(DataSource):
    def reader(self, schema):
        return FakeCollection(self.options, schema)

    def writer(self, schema, overwrite):
        return FakeCollection(self.options, schema)


@pytest.fixture
def store(spark, tmp_path):
    """Register the fake data source and return CLI arguments for an empty document store."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(DocumentStore)
    connector_args = [
        "--format",
        "DocumentStore",
        "--address-by",
        "database",
        "collection",
    ]
    return ["--store", str(tmp_path), *connector_args]


def test_serve_reads_document_store_and_separate_history_cache(spark, store, tmp_path):
    def make_similarity_doc(product_id, *similar_ids):
        return {
            "product_id": product_id,
            "recs": [{"product_id": p, "score": 0.5} for p in similar_ids],
        }

    collections = {
        "similarity_lists": [
            make_similarity_doc(1, 2, 3),
            make_similarity_doc(2, 1),
            make_similarity_doc(3, 1),
        ],
        "ratings": [{"user_id": 7, "product_id": 3, "score": 1.0, "ts": 0}],
        "cache": [{"list_key": "userId:7", "entries": ["1:4"]}],
    }
    for name, documents in collections.items():
        (tmp_path / name).write_text(json.dumps(documents))
    feed_dir = shop.write(
        tmp_path, {tables.RATING_MESSAGES: [(1, None, "7|1|5|100", 0)]}
    )

    history_args = [
        "--history",
        "DocumentStore",
        f"database={tmp_path}",
        "collection=cache",
    ]
    path_args = [
        "--feed",
        feed_dir,
        "--output",
        f"{tmp_path}/out",
        "--checkpoint",
        f"{tmp_path}/progress",
    ]
    cli.main(["serve", *history_args, *path_args, "--once", *store])
    served_df = spark.read.parquet(f"{tmp_path}/out/live_lists.parquet")
    assert rows(served_df.select("user_id", "recs")) == [(7, [(2, 2.0)])]


def test_serve_and_tune_read_collections_in_shop_layout(spark, store, tmp_path):
    rows_by_table = {
        tables.RATINGS: [(7, 3, 1.0, 0), (7, 1, 4.0, 0), (8, 1, 5.0, 0)],
        tables.SIMILARITY_LISTS: [(1, [(2, 0.5), (3, 0.5)]), (2, [(1, 0.5)])],
        tables.SERVED_LISTS: [(2, 7, [(3, 1.5)]), (1, 7, [])],
        tables.HISTORY_LISTS: [("userId:7", ["1:4"])],
        tables.RATING_MESSAGES: [(1, None, "7|1|5|100", 0)],
    }
    data_dir = shop.write(tmp_path, rows_by_table)
    cli.main(["publish-documents", *store])

    def read_collection(name):
        return json.loads((tmp_path / name).read_text())

    assert {
        "userId": 8,
        "productId": 1,
        "score": 5.0,
        "timestamp": 0,
    } in read_collection("Rating")
    assert {"productId": 2, "recs": [{"product": 1, "score": 0.5}]} in read_collection(
        "ProductRecs"
    )
    assert read_collection("StreamRecs") == [
        {"userId": 7, "recs": [{"productId": 3, "score": 1.5}]}
    ]

    common_args = ["--shop-layout", "--output", f"{data_dir}/out", *store]
    history_args = ["--history", "parquet", f"path={data_dir}/history_lists.parquet"]
    stream_args = ["--feed", data_dir, "--checkpoint", f"{data_dir}/progress", "--once"]
    cli.main(["serve", *history_args, *stream_args, *common_args])
    served_df = spark.read.parquet(f"{data_dir}/out/live_lists.parquet")
    assert rows(served_df.select("user_id", "recs")) == [(7, [(2, 2.0)])]
    grid_args = ["--ranks", "2", "--reg-params", "0.1", "--iterations", "1"]
    cli.main(["tune", *grid_args, "--publish", *common_args])
    assert len(read_collection("user_recs")) == 2
