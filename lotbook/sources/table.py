"""Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Spark's ``overwrite`` deletes before it writes, and an interrupted ``append`` leaves partial
output behind. Here every write goes to a new folder, and a numbered commit file then lists
the folders that make up the table. Until that file exists, readers see the previous version.
Nothing is deleted, so a job can safely read the table it is overwriting.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from lotbook.functions.periods import Periods
from lotbook.operators.relational import join_null_safe, empty_dataframe, union_by_name
from lotbook.session import materialize
from lotbook.sources.filesystem import Folder

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_DATA_PREFIX = "data-"
# Compact this many appended folders of one generation into one folder of the next. This keeps
# the folder count per partition low under frequent appends while limiting write amplification.
MERGE_FOLDERS = 16


class Table:
    """A handle to the latest committed version of a table, which may not exist yet.

    The handle advances with its own commits. If a concurrent writer commits first, the next
    write raises ``FileExistsError`` and leaves the table unchanged.

    Args:
        spark: The session used for reads and writes.
        location: The table's root folder.
        schema: The table schema. Columns missing from an adopted file are read as null.
        partition: Calendar periods, or a low-cardinality expression giving each row a plain-text
            partition label. Partitions can be read and overwritten independently.
        sort_by: The sort columns within a partition, across its files. A write with ``grouped``
            set assumes the rows are already clustered and only sorts within each file.
        file_rows: The maximum number of rows per file, or 0 for no limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition: Periods | Column | None = None,
        sort_by: Sequence[str] = (),
        file_rows: int = 0,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema.toNullable()
        self.partition = partition
        self.sort_by = sort_by
        self.file_rows = file_rows
        self._commits = Folder(spark, f"{self.location}/commits")
        self.version = self._newest_version()
        state = (
            json.loads(self._commits.read(_commit_file_name(self.version)))
            if self.version
            else {}
        )
        self._folders: dict[str, list[str]] = state.get("folders", {})
        self._notes: dict[str, list[str]] = state.get("notes", {})
        self.properties: dict = state.get("properties", {})

    @property
    def partitions(self) -> set[str]:
        """The labels of the stored partitions."""
        return set(self._folders)

    def require(self) -> "Table":
        """Return this table, or raise if it is missing, so a mistyped path is not read as empty."""
        if not self.version:
            raise FileNotFoundError(f"there is no table at {self.location}")
        return self

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition labels of ``rows``."""
        if self.partition is None:
            return {_DEFAULT_PARTITION}
        if isinstance(self.partition, Periods):
            return self.partition.among(rows)
        return set(rows.agg(collect_set(self._label)).first()[0])

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of this version, isolated from later writes."""
        labels = (
            self.partitions if partitions is None else self.partitions & set(partitions)
        )
        return self.read_paths({label: self._folders[label] for label in labels})

    def read_paths(
        self, paths: Mapping[str, Sequence[str]], locate: bool = False
    ) -> DataFrame:
        """Read the given folders or files per partition. ``locate`` adds a ``_file`` column."""
        managed_paths = []
        external_paths = defaultdict(list)
        for label in sorted(paths):
            for path in paths[label]:
                if path.startswith(_DATA_PREFIX):
                    managed_paths.append(self._resolve(path))
                else:
                    external_paths[path].append(label)
        # Adopted files may also contain rows from other partitions, so they need a filter.
        scans = defaultdict(list, {None: managed_paths} if managed_paths else {})
        for path, labels in external_paths.items():
            scans[tuple(labels)].append(path)
        dfs = []
        for labels, scan_paths in scans.items():
            df = self.spark.read.schema(self.schema).parquet(*scan_paths)
            if locate:
                df = df.withColumn("_file", col("_metadata.file_path"))
            dfs.append(df if labels is None else df.filter(self._selects(labels)))
        if dfs:
            return union_by_name(dfs)
        empty_df = empty_dataframe(self.spark, self.schema)
        return empty_df.withColumn("_file", lit("")) if locate else empty_df

    def files_with(
        self, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> dict[str, list[str]]:
        """Return the files containing rows that match ``filter_fn``, grouped by partition."""
        matched_df = filter_fn(self.read_paths(self._folders, locate=True))
        root_uri = f"{Folder(self.spark, self.location).uri}/"
        files = defaultdict(list)
        for label, uri in matched_df.select(self._label, "_file").distinct().collect():
            path = unquote(uri)
            files[label].append(
                path.removeprefix(root_uri)
                if path.startswith(root_uri + _DATA_PREFIX)
                else path
            )
        return files

    def adopt(self, path: str, partitions: Collection[str] | None = None) -> None:
        """Create the table as a shallow clone of existing Parquet files.

        The files are never modified and back each partition until it is overwritten. If
        ``partitions`` is omitted, the files are scanned to discover them.
        """
        if self.version:
            raise FileExistsError(f"there is already a table at {self.location}")
        if partitions is None:
            partitions = self.partitions_of(
                self.spark.read.schema(self.schema).parquet(path)
            )
        self._commit(dict.fromkeys(partitions, [Folder(self.spark, path).uri]))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` atomically."""
        self.append_staged(self.stage(rows))

    def stage(self, rows: DataFrame, grouped: bool = False) -> dict[str, list[str]]:
        """Write ``rows`` without committing. Readers see them only after :meth:`append_staged`."""
        return self._write(rows, 1, grouped)

    def append_staged(self, staged_paths: Mapping[str, list[str]]) -> None:
        """Atomically append the rows written by :meth:`stage`."""
        folders, generation = _merge_paths(self._folders, staged_paths), 1
        while True:
            candidates = {
                label: [
                    path
                    for path in paths
                    if path.startswith(f"{_DATA_PREFIX}{generation}-")
                ]
                for label, paths in folders.items()
            }
            to_compact = {
                label: candidates[label]
                for label in candidates
                if len(candidates[label]) >= MERGE_FOLDERS
            }
            if not to_compact:
                return self._commit(folders)
            generation += 1
            compacted_paths = self._write(self.read_paths(to_compact), generation)
            folders = _merge_paths(_remove_paths(folders, to_compact), compacted_paths)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        on_staged: Callable[[DataFrame], None] | None = None,
        grouped: bool = False,
    ) -> None:
        """Overwrite the whole table, or the given partitions, to which ``rows`` must belong.

        ``on_staged`` is called with the written rows just before the commit.
        """
        retained_partitions = (
            set() if partitions is None else self.partitions - set(partitions)
        )
        staged_paths = self._write(rows, grouped=grouped)
        if conflicts := retained_partitions & set(staged_paths):
            raise ValueError(
                f"rows fall outside the partitions being replaced: {sorted(conflicts)}"
            )
        if on_staged:
            on_staged(self.read_paths(staged_paths))
        self._commit(
            {
                **{label: self._folders[label] for label in retained_partitions},
                **staged_paths,
            }
        )

    def replace_files(
        self,
        rows: DataFrame,
        files: Mapping[str, Sequence[str]],
        on_staged: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Like :meth:`replace`, but replace only the files returned by :meth:`files_with`."""
        current_paths = dict(self._folders)
        for label, replaced_files in files.items():
            parents = {file.rpartition("/")[0] for file in replaced_files}
            current_paths[label] = [
                path for path in current_paths[label] if path not in parents
            ]
            for folder in parents.intersection(self._folders[label]):
                names = Folder(self.spark, self._resolve(folder)).names("[^_.]*")
                current_paths[label] += [f"{folder}/{name}" for name in names]
            if unknown_files := set(replaced_files) - set(current_paths[label]):
                raise ValueError(
                    f"these files are not in partition {label}: {sorted(unknown_files)}"
                )
        staged_paths = self._write(rows)
        if on_staged:
            on_staged(self.read_paths(staged_paths))
        self._commit(_merge_paths(_remove_paths(current_paths, files), staged_paths))

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``rows``, replacing existing rows that match on ``keys``.

        Only the partitions of ``rows`` are rewritten, so a key must not change partition.
        """
        affected_partitions = self.partitions_of(rows)
        unchanged_df = join_null_safe(
            self.read(affected_partitions), rows.select(*keys), keys, "anti"
        )
        self.replace(
            unchanged_df.unionByName(rows.select(*self.schema.names)),
            affected_partitions,
        )

    def compact(self) -> None:
        """Rewrite the table in its configured layout, superseding adopted and appended files."""
        self.replace(self.read())

    def record(
        self,
        log_name: str,
        rows: DataFrame,
        keys: Sequence[str],
        time_column: str | None = None,
    ) -> None:
        """Idempotently append to one of this table's logs, skipping keys already logged.

        If the keys determine ``time_column``, pass it to partition the log by month and read
        only the affected months.
        """
        log_table = Table(
            self.spark,
            f"{self.location}/{log_name}",
            rows.schema,
            time_column and Periods(time_column),
        )
        log_table.properties["schema"] = rows.schema.jsonValue()
        if log_table.version:
            rows = materialize(rows)
            existing_keys = (
                log_table.read(log_table.partitions_of(rows)).select(*keys).distinct()
            )
            rows = materialize(join_null_safe(rows, existing_keys, keys, "anti"))
            if rows.isEmpty():
                return
        log_table.append(rows)

    def note(self, log_name: str, rows: DataFrame) -> None:
        """Stage a log entry that is published only if the next commit succeeds."""
        folder = f"{log_name}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.location}/{folder}")
        self._notes = _merge_paths(self._notes, {log_name: [folder]})

    def last_note(self, log_name: str) -> DataFrame:
        """Read the latest log entry written by :meth:`note`."""
        return self.spark.read.parquet(f"{self.location}/{self._notes[log_name][-1]}")

    def recorded(self, log_name: str) -> DataFrame:
        """Read a log written by :meth:`record` or by :meth:`note`."""
        if log_name in self._notes:
            return self.spark.read.parquet(
                *(f"{self.location}/{folder}" for folder in self._notes[log_name])
            )
        log_table = Table(
            self.spark, f"{self.location}/{log_name}", StructType()
        ).require()
        log_table.schema = StructType.fromJson(log_table.properties["schema"])
        return log_table.read()

    def superseded_folders(self) -> list[str]:
        """List the data folders that this version does not reference.

        They are safe to delete once no job is reading an older version or writing a newer one.
        """
        referenced = {
            path.partition("/")[0] for paths in self._folders.values() for path in paths
        }
        data_folders = Folder(self.spark, self.location).names(f"{_DATA_PREFIX}*")
        return sorted(
            f"{self.location}/{name}" for name in data_folders if name not in referenced
        )

    @property
    def _label(self) -> Column:
        if self.partition is None:
            return lit(_DEFAULT_PARTITION)
        return (
            self.partition.label
            if isinstance(self.partition, Periods)
            else self.partition
        )

    def _selects(self, labels: Collection[str]) -> Column:
        is_date_partitioned = isinstance(self.partition, Periods)
        return (
            self.partition.select(labels)
            if is_date_partitioned
            else self._label.isin(*labels)
        )

    def _resolve(self, path: str) -> str:
        return f"{self.location}/{path}" if path.startswith(_DATA_PREFIX) else path

    def _write(
        self, rows: DataFrame, generation: int = 0, grouped: bool = False
    ) -> dict[str, list[str]]:
        """Write ``rows`` to a new folder and return the relative paths by partition."""
        folder = f"{_DATA_PREFIX}{generation}-{uuid.uuid4().hex}"
        output_path = f"{self.location}/{folder}"
        rows = rows.select(*self.schema.names)
        partition_columns = []
        if self.partition is not None:
            rows = rows.withColumn(_PARTITION_COLUMN, self._label)
            partition_columns = [_PARTITION_COLUMN]
        if self.sort_by:
            sort_columns = [*partition_columns, *self.sort_by]
            clustered_df = rows if grouped else rows.repartitionByRange(*sort_columns)
            rows = clustered_df.sortWithinPartitions(*sort_columns)
        rows.write.option("maxRecordsPerFile", self.file_rows).partitionBy(
            *partition_columns
        ).parquet(output_path)
        if not partition_columns:
            return {_DEFAULT_PARTITION: [folder]}
        names = Folder(self.spark, output_path).names(f"{_PARTITION_COLUMN}=*")
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{folder}/{name}"]
            for name in names
        }

    def _commit(self, folders: dict[str, list[str]]) -> None:
        state = {
            "folders": folders,
            "notes": self._notes,
            "properties": self.properties,
        }
        self._commits.publish(
            _commit_file_name(self.version + 1), json.dumps(state, sort_keys=True)
        )
        self.version, self._folders = self.version + 1, folders

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Gapless numbering avoids a listing."""
        latest, step = 0, 1
        while self._commits.has(_commit_file_name(latest + step)):
            latest, step = latest + step, step * 2
        while step := step // 2:
            if self._commits.has(_commit_file_name(latest + step)):
                latest += step
        return latest


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _merge_paths(
    paths: Mapping[str, list[str]], to_add: Mapping[str, list[str]]
) -> dict[str, list[str]]:
    return {
        label: paths.get(label, []) + to_add.get(label, [])
        for label in {*paths, *to_add}
    }


def _remove_paths(
    paths: Mapping[str, list[str]], to_remove: Mapping[str, Sequence[str]]
) -> dict:
    remaining = {
        label: sorted(set(paths[label]).difference(to_remove.get(label, ())))
        for label in paths
    }
    return {
        label: partition_paths
        for label, partition_paths in remaining.items()
        if partition_paths
    }
