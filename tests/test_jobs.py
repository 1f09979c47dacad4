"""CLI tests for batch job outputs and reruns.

The catalog and ratings are synthetic, and the last line of each is deliberately malformed.
"""

import json

import pytest

from shelfrank import cli
from shelfrank.plans import models, serving
from shelfrank.sources import tables
from shelfrank.sources.store import Store
from tests.support import rows

PRODUCT_TEXT = (
    "".join(f"{i}^Item {i}^1^C^u^Home^tag\r\n" for i in range(1, 10)) + "broken\n"
)
RATING_LINES = [f"{i % 11},{i % 8 + 1},{i % 5 + 1},{i * 86_400}" for i in range(40)]
RATING_TEXT = "\n".join([*RATING_LINES, "1,2"])
QUICK_FIT_ARGS = ["--rank", 3, "--iterations", 1]


@pytest.fixture
def run(spark, store, capsys):
    """Return a function that runs a job against the store and parses its JSON output."""

    def run_job(job, *args):
        cli.main([job, *map(str, args), "--store", store.location])
        return json.loads(capsys.readouterr().out or "null")

    return run_job


@pytest.fixture
def text_file(tmp_path):
    def write(name, text):
        (tmp_path / name).write_bytes(text.encode())
        return tmp_path / name

    return write


@pytest.fixture
def raw_files(text_file):
    products_path = text_file("p.txt", PRODUCT_TEXT)
    ratings_path = text_file("r.txt", RATING_TEXT)
    return ["--products", products_path, "--ratings", ratings_path]


def test_in_place_jobs_initialize_new_output_from_source_store(
    spark, folders, store, text_file
):
    source = Store(spark, folders["odd"])
    path_args = ["--store", source.location, "--output", store.location]
    cli.main(["compact-lists", *path_args])
    assert store.read(tables.SERVED_LISTS).count() > 0
    tables_by_job = {"merge-catalog": tables.PRODUCTS, "append-ratings": tables.RATINGS}
    input_path = str(text_file("new.txt", "777777^New^^^^^\n777777,1,4,5\n"))
    for job, table in tables_by_job.items():
        cli.main([job, "--file", input_path, "--delivery", "a", *path_args])
        assert store.read(table).count() == source.read(table).count() + 1


def test_compact_lists_is_idempotent(spark, folders, store):
    source = Store(spark, folders["odd"])
    store.replace(tables.SERVED_LISTS, source.read(tables.SERVED_LISTS))
    serving.compact_lists(source, store)
    first_run_rows = rows(store.read(tables.SERVED_LISTS))
    serving.compact_lists(source, store)
    assert rows(store.read(tables.SERVED_LISTS)) == first_run_rows


def test_worse_model_is_not_promoted(spark, folders, run, store):
    for table in (tables.RATINGS, tables.RATING_EVENTS):
        store.replace(table, Store(spark, folders["tiny"]).read(table))
    assert run("train", *QUICK_FIT_ARGS, "--reg-param", 0.1) == {"release": 1}
    saved_factors = rows(models.load_model(store).users)
    report = run("promote", *QUICK_FIT_ARGS, "--reg-param", 50)
    assert {row["model"]: row["is_published"] for row in report} == {
        "new": False,
        "saved": True,
    }
    assert rows(models.load_model(store).users) == saved_factors


STREAM_COMMANDS = [
    *(f"follow {table}" for table in cli.TABLE_SYNC_HANDLERS),
    "serve-stateful --bonus gated",
    "serve-latest",
    "train-and-serve --rank 2 --iterations 1",
]


@pytest.mark.parametrize("command", STREAM_COMMANDS)
def test_stream_command_commits_batch_and_writes_output(
    folders, tmp_path, concurrently, command
):
    def check(command):
        output_dir = tmp_path / str(STREAM_COMMANDS.index(command))
        path_args = [
            "--output",
            str(output_dir),
            "--checkpoint",
            f"{output_dir}/progress",
        ]
        cli.main([*command.split(), "--store", folders["odd"], *path_args, "--once"])
        assert (output_dir / "progress" / "commits" / "0").exists()
        assert list(output_dir.rglob("part-*.parquet"))

    concurrently(check)
