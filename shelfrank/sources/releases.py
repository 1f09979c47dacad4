"""Versioned releases of the factor model. Readers never see a mix of tables from different ones."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from shelfrank.session import run_concurrently
from shelfrank.sources import files
from shelfrank.sources.store import Store
from shelfrank.sources.tables import Table

RELEASES_DIR = "model_releases"


@dataclass(frozen=True)
class Release:
    """A model release and the store holding its tables, identified by release number."""

    number: int
    tables: Store = field(compare=False)


def list_releases(store: Store) -> list[Release]:
    """Return the committed releases, oldest first. The store's own tables are release 0."""
    dir_names = files.list_completed_subdirs(
        store.spark, f"{store.location}/{RELEASES_DIR}"
    )
    published = (
        Release(int(n.partition("-")[0]), store.child(f"{RELEASES_DIR}/{n}"))
        for n in dir_names
    )
    return [Release(0, store), *published]


def get_current_release(store: Store) -> Release:
    """Return the latest committed release."""
    return list_releases(store)[-1]


def publish_release(store: Store, table_dfs: Mapping[Table, DataFrame]) -> int:
    """Write the tables to a new directory, commit it atomically, and return the release number."""
    release_number = get_current_release(store).number + 1
    release_store = store.child(
        f"{RELEASES_DIR}/{release_number:08d}-{uuid.uuid4().hex}"
    )
    run_concurrently(
        store.spark,
        *(partial(release_store.replace, *item) for item in table_dfs.items()),
    )
    files.write_success_marker(store.spark, release_store.location)
    return release_number
