"""Streaming ingestion of worksheet export files from a landing folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lotbook.functions.clock import to_utc_wall_time
from lotbook.operators.skew import join_lookup
from lotbook.plans.ledger_sync import sync_ledger
from lotbook.schemas import INT, LONG, STRING, TIMESTAMP_NTZ, record
from lotbook.sources.files import (
    escape_glob_path,
    assign_row_ids,
    read_cells,
    read_sheet,
)
from lotbook.sources.filesystem import Folder
from lotbook.sources.table import Table
from lotbook.streaming.runner import StreamConfig, read_file_stream

_EXPORT_SCHEMA = record(export=STRING, export_number=INT, landed_micros=LONG)
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def exports_table(spark: SparkSession, location: str) -> Table:
    """Return the registry of export numbers and timestamps for the ledger at ``location``."""
    return Table(
        spark, f"{location}/exports", record(_EXPORT_SCHEMA, exported_at=TIMESTAMP_NTZ)
    )


def stream_worksheet_files(
    spark: SparkSession,
    folder: str,
    config: StreamConfig,
    location: str,
    file_format: str = "csv",
    add_metadata: bool = True,
) -> StreamingQuery:
    """Append new trades to the ledger as exports arrive in ``folder``.

    Use ``add_metadata`` for exports that have neither ``row_id`` nor ``exported_at``. Each is a
    single file or a subfolder of part files. Exports and parts are ordered by name and must
    arrive in that order.

    Every file's columns are validated. If any are missing, the query fails with the file name and
    commits nothing from the batch, which is reprocessed once the file has been fixed.
    """
    root_uri = f"{Folder(spark, folder).uri}/"

    def extract_export_name(path_column: str) -> Column:
        """Return the first path segment below the landing folder."""
        return split(path_column, "/+")[len(list(filter(None, root_uri.split("/"))))]

    def load_exports(files_df: DataFrame) -> None:
        # One row per export. Files are keyed by their URL-encoded name but opened by the raw one.
        files_by_export = files_df.groupBy(
            extract_export_name("file").alias("export"),
            extract_export_name("path").alias("name"),
        )
        exports = (
            files_by_export.agg(unix_micros(F.min("modificationTime")))
            .orderBy("name")
            .collect()
        )
        paths = [escape_glob_path(root_uri + export.name) for export in exports]
        if paths and add_metadata:
            cells = read_cells(files_df.sparkSession, paths, file_format)
            export_times = _register_exports(
                exports_table(files_df.sparkSession, location), exports
            )
            timestamped_cells = join_lookup(
                cells.withColumn("export", extract_export_name("file")),
                export_times,
                ["export"],
            )
            sync_ledger(assign_row_ids(timestamped_cells), location)
        elif paths:
            sync_ledger(read_sheet(files_df.sparkSession, paths, file_format), location)

    schema = StructType.fromDDL(_FILE_LISTING_SCHEMA)
    listing = read_file_stream(
        spark, folder, schema, "binaryFile", recursiveFileLookup="true"
    )
    file_path = col("_metadata.file_path").alias("file")
    return config.start(
        listing.select(file_path, "path", "modificationTime"), load_exports
    )


def _register_exports(
    registry: Table, exports: list[tuple[str, str, int]]
) -> DataFrame:
    """Assign new exports a sequence number and a strictly increasing arrival timestamp."""
    registered_df = registry.read().filter(
        col("export").isin([export for export, _, _ in exports])
    )
    registered_exports = {row.export for row in registered_df.collect()}
    (export_number, latest_micros), new_rows = (
        registry.properties.get("last", (0, 0)),
        [],
    )
    for export, _, landed_micros in exports:
        if export not in registered_exports:
            export_number = export_number + 1
            latest_micros = max(landed_micros, latest_micros + 1)
            new_rows.append((export, export_number, latest_micros))
    if new_rows:
        registry.properties["last"] = (export_number, latest_micros)
        new_exports = registry.spark.createDataFrame(new_rows, _EXPORT_SCHEMA).coalesce(
            1
        )
        exported_at = to_utc_wall_time(timestamp_micros("landed_micros"))
        registry.append(new_exports.withColumn("exported_at", exported_at))
    return registry.read().select("export", "exported_at")
