"""Named tables at one location, read and written through Spark's data sources."""

from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from shelfrank.session import create_empty_df, new_scratch_dir
from shelfrank.sources import changes, files
from shelfrank.sources.changes import Change
from shelfrank.sources.tables import Table

# A lookup reads at least one page per id, so clustered Parquet tables use small pages.
LOOKUP_PARQUET_OPTIONS = {"parquet.page.row.count.limit": "512"}


class Store:
    """A directory that stores each table as ``<name>.<format>``, either a file or a directory.

    Upserts are merge-on-read: they are logged under ``_changes`` until :meth:`fold` compacts them
    into the table's base files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.format = format
        self.options = dict(options or {})
        self._own_folders = files.OutputDirTracker(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared directory."""
        return cls(spark, new_scratch_dir(spark))

    def child(self, name: str) -> "Store":
        """Return a store rooted at a subdirectory of this one."""
        return Store(self.spark, f"{self.location}/{name}", self.format, self.options)

    def path(self, table: Table) -> str:
        """Return the path of the table's base files."""
        return f"{self.location}/{table.name}.{self.format}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has a base path or any committed changes."""
        return files.exists(self.spark, self.path(table)) or bool(self._changes(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table with all committed upserts applied."""
        pending = changes.get_pending_changes(self._changes(table))
        if not pending:
            return self._read_base(table)
        changes_df = self._read_changes(table, pending)
        upserted_df = _drop_tombstones(
            table,
            (
                changes_df
                if len(pending) == 1
                else changes.get_latest_rows_per_key(changes_df, table.key)
            ),
        )
        if pending[0].since == changes.BASE_CHANGE_NO or not files.has_data(
            self.spark, self.path(table)
        ):
            return upserted_df
        unchanged_df = self._read_base(table).join(
            changes_df, list(table.key), "left_anti"
        )
        return upserted_df.unionByName(unchanged_df)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return (
            self.read(table)
            if self.exists(table)
            else create_empty_df(self.spark, table.schema)
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not be derived from the table."""
        self._write_base(table, df)
        if self._changes(table):
            self._mark_current(table, changes.REPLACED)

    def was_written(self, table: Table) -> bool:
        """Return whether a full write of the table has been committed."""
        pending = changes.get_pending_changes(self._changes(table))
        has_pending_snapshot = (
            bool(pending) and pending[0].since == changes.BASE_CHANGE_NO
        )
        return has_pending_snapshot or files.has_success_marker(
            self.spark, self.path(table)
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to a table written by :meth:`replace`."""
        self._writer(table, _laid_out(table, df)).mode("append").save(self.path(table))

    def write_part(self, table: Table, df: DataFrame, label: str) -> None:
        """Write the partition named by ``label``, overwriting it if it already exists."""
        partition_path = self._part_path(table, label)
        self._writer(table, df.select(*table.columns)).mode("overwrite").save(
            partition_path
        )
        files.write_success_marker(self.spark, partition_path)

    def has_part(self, table: Table, label: str) -> bool:
        """Return whether the partition named by ``label`` was written successfully."""
        return files.has_success_marker(self.spark, self._part_path(table, label))

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        label: str,
        removed_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Replace all stored rows for the keys in ``df``, and delete those in ``removed_keys``.

        ``label`` is an idempotency key: the write is skipped if a change with this label exists.
        Either way, the rows written by that change are returned, so downstream steps of a replayed
        job get the same input. External readers only see the change after :meth:`fold`.
        """
        label = quote(label, safe="")
        change = changes.find_change_by_label(self._changes(table), label)
        if change is None:
            change_df = df.select(*table.columns, lit(False).alias("is_removed"))
            if removed_keys is not None:
                tombstones_df = removed_keys.select(
                    *table.key, lit(True).alias("is_removed")
                )
                change_df = change_df.unionByName(
                    tombstones_df, allowMissingColumns=True
                )
            change = self._write_change(table, change_df, label=label)
        return _drop_tombstones(table, self._read_changes(table, [change]))

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite a keyed table with ``df``, which may be derived from the table.

        The rows are first staged in the change log as a full snapshot, so a failure during the
        overwrite loses no data, and the next :meth:`fold` completes it.
        """
        snapshot_df = df.select(*table.columns, lit(False).alias("is_removed"))
        snapshot = self._write_change(table, snapshot_df, since=changes.BASE_CHANGE_NO)
        self._write_base(table, self._read_changes(table, [snapshot]))
        self._own_folders.add(self._mark_current(table, changes.FOLDED))
        self._own_folders.remove_if_own(self._change_path(table, snapshot))

    def fold(self, table: Table) -> None:
        """Compact pending upserts into the base files, making them visible to external readers."""
        if changes.get_pending_changes(self._changes(table)):
            self.rewrite(table, self.read(table))

    def consolidate(
        self, table: Table, at_a_time: int = 10, fold_share: float = 0.25
    ) -> None:
        """Compact the table's pending changes once enough have accumulated.

        Changes are merged with each other, or into the base files once they reach ``fold_share``
        of the base size. Either way, write amplification stays low. A change written by this run
        is deleted one compaction after it is superseded, so the last batch can always be replayed.
        """
        change_log = self._changes(table)
        pending = changes.get_pending_changes(change_log)
        if not changes.select_changes_to_compact(pending, at_a_time):
            return
        pending_bytes = sum(
            files.size(self.spark, self._change_path(table, c)) for c in pending
        )
        if pending_bytes >= fold_share * files.size(self.spark, self.path(table)):
            self.fold(table)
        else:
            while to_compact := changes.select_changes_to_compact(pending, at_a_time):
                latest_df = changes.get_latest_rows_per_key(
                    self._read_changes(table, to_compact), table.key
                )
                partitioned_df = latest_df.repartitionByRange(*table.order)
                pending[-len(to_compact) :] = [
                    self._write_change(table, partitioned_df, since=to_compact[0].since)
                ]
        for change in set(change_log) - set(changes.get_active_changes(change_log)):
            self._own_folders.remove_if_own(self._change_path(table, change))

    def _reader(self, schema: str) -> DataFrameReader:
        return (
            self.spark.read.format(self.format).options(**self.options).schema(schema)
        )

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        layout_options = (
            LOOKUP_PARQUET_OPTIONS if table.order and self.format == "parquet" else {}
        )
        return df.write.format(self.format).options(**layout_options | self.options)

    def _write_base(self, table: Table, df: DataFrame) -> None:
        self._writer(table, _laid_out(table, df)).mode("overwrite").save(
            self.path(table)
        )
        files.write_success_marker(self.spark, self.path(table))

    def _read_base(self, table: Table) -> DataFrame:
        return self._reader(table.schema).load(self.path(table)).drop("part")

    def _part_path(self, table: Table, label: str) -> str:
        return f"{self.path(table)}/part={quote(label, safe='')}"

    def _change_path(self, table: Table, change: Change) -> str:
        return f"{self.location}/_changes/{table.name}/{change.folder}"

    def _changes(self, table: Table) -> list[Change]:
        if not table.key:
            return []
        dir_names = files.list_completed_subdirs(
            self.spark, f"{self.location}/_changes/{table.name}"
        )
        return [Change.from_folder(name) for name in dir_names]

    def _read_changes(self, table: Table, selected_changes: list[Change]) -> DataFrame:
        paths = [self._change_path(table, change) for change in selected_changes]
        return self._reader(f"{table.schema}, {changes.CHANGE_METADATA_SCHEMA}").load(
            paths
        )

    def _write_change(
        self,
        table: Table,
        change_df: DataFrame,
        since: int | None = None,
        label: str = "",
    ) -> Change:
        if not table.key:
            raise ValueError(
                f"{table.name} has no key, so it can only be replaced or added to"
            )
        change_no = self._next_number(table)
        change = Change(change_no, change_no if since is None else since, label)
        change_path = self._change_path(table, change)
        numbered_df = change_df.withColumn(
            "change_no", lit(change.number).cast("bigint")
        )
        sorted_df = numbered_df.sortWithinPartitions(*table.order)
        self._writer(table, sorted_df).mode("overwrite").save(change_path)
        files.write_success_marker(self.spark, change_path)
        self._own_folders.add(change_path)
        return change

    def _mark_current(self, table: Table, label: str) -> str:
        marker_path = self._change_path(
            table, Change(self._next_number(table), changes.BASE_CHANGE_NO, label)
        )
        files.write_success_marker(self.spark, marker_path)
        return marker_path

    def _next_number(self, table: Table) -> int:
        return max((change.number for change in self._changes(table)), default=0) + 1


class ConnectorStore:
    """Tables accessed through a Spark connector, such as one for a document store.

    Any job can use it as a source, and jobs that overwrite whole tables can use it as a sink.
    ``table_option`` is the connector option that takes the table name. Without it, ``options``
    must identify a single table.
    """

    def __init__(
        self,
        spark: SparkSession,
        format: str,
        table_option: str | None,
        options: Mapping[str, str],
    ):
        self.spark = spark
        self.format = format
        self.table_option = table_option
        self.options = dict(options)

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.load(
            format=self.format, schema=table.schema, **self._address(table)
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Delegate to :meth:`read`, since these stores already treat a missing table as empty."""
        return self.read(table)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table. Indexing for lookups is left to the underlying store."""
        writer = df.select(*table.columns).write
        writer.save(format=self.format, mode="overwrite", **self._address(table))

    def write_part(self, table: Table, df: DataFrame, label: str) -> None:
        """Write the partition as a separate table named ``<name>_<label>``."""
        self.replace(Table(f"{table.name}_{label}", table.schema), df)

    def _address(self, table: Table) -> dict[str, str]:
        return self.options | (
            {self.table_option: table.name} if self.table_option else {}
        )


AnyStore = Store | ConnectorStore


def _drop_tombstones(table: Table, changes_df: DataFrame) -> DataFrame:
    return changes_df.filter("NOT is_removed").select(*table.columns)


def _laid_out(table: Table, df: DataFrame) -> DataFrame:
    """Select the table's columns, then range-partition and sort by its sort order, if any."""
    df = df.select(*table.columns)
    if not table.order:
        return df
    # Use the input partition id as the last range key, so even duplicate rows can be split up.
    partitioned_df = df.withColumn("origin", spark_partition_id()).repartitionByRange(
        *table.order, "origin"
    )
    return partitioned_df.drop("origin").sortWithinPartitions(*table.order)
