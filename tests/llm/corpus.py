"""Helpers for small test corpora. All texts are synthetic, built from meaningless random words."""

import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm import queries

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def generate_random_text(seed, n_words, word_length_range=(2, 8)):
    """Generate random lowercase words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(
            rng.choices(
                "abcdefghijklmnopqrstuvwxyzé", k=rng.randint(*word_length_range)
            )
        )
        for _ in range(n_words)
    )


def replace_words(text, positions):
    """Return the text with the words at the given positions replaced by placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{len(positions)}"
    return " ".join(words)


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a JVM-backed DataFrame from the rows, so that reading it starts no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with ids starting at 0."""
    return table(spark, [(*row, "en", "web") for row in enumerate(texts)])


def collect_sorted_by_doc_id(df, *columns):
    """Collect the given columns sorted by ``doc_id``, as scalars for one column or else tuples."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row.doc_id
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


def load_sample_rows(data_dir, table_name):
    """Load a sample table as a list of dictionaries, sorted by its first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def run_sql_file(data_dir, query_name):
    """Run one of the package's SQL files in DuckDB against the documents in ``data_dir``."""
    with open(
        os.path.join(os.path.dirname(queries.__file__), "sql", f"{query_name}.sql")
    ) as sql_file:
        sql = sql_file.read()
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def get_tokenizer_path(name=queries.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
