"""CSV and JSON Lines I/O for worksheet exports, quote responses and bar document dumps."""

import csv
import io
import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    arrow_udf,
    col,
    collect_list,
    flatten,
    get,
    json_object_keys,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)
from pyspark.sql.types import StructType

from lotbook.functions.clock import to_utc_wall_time
from lotbook.operators.skew import join_lookup
from lotbook.operators.timeline import running_row_number, running
from lotbook.schemas import (
    BARS_SCHEMA,
    PAYLOADS_SCHEMA,
    SHEET_CELLS_SCHEMA,
    SHEET_ORIGIN_SCHEMA,
    STRING,
    record,
)
from lotbook.session import materialize
from lotbook.sources.filesystem import resolve_task_file_system

SHEET_FORMATS = ("csv", "json")

_SHEET_FILE_SCHEMA = record(SHEET_ORIGIN_SCHEMA, SHEET_CELLS_SCHEMA)
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Escape quotes by doubling them (RFC 4180). Spark's default backslash corrupts Windows paths.
_CSV_OPTIONS = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}
# With a null sentinel that no sheet contains, unquoted empty cells are null and quoted ones are "".
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"}


def write_landing_files(
    df: DataFrame, path: str, file_format: str, subfolder: str | None = None
) -> None:
    """Write ``df`` losslessly to a new directory of CSV or JSON files.

    If ``subfolder`` is given, partition by that column and append to the directory instead.
    """
    _validate_format(file_format)
    options = {**_WRITE_OPTIONS[file_format], "timestampNTZFormat": _TIMESTAMP_FORMAT}
    writer = df.write.partitionBy(subfolder).mode("append") if subfolder else df.write
    writer.format(file_format).options(**options).save(path)


def read_sheet(
    spark: SparkSession, paths: str | list[str], file_format: str
) -> DataFrame:
    """Read worksheet exports with every cell as a string, matching columns by name.

    Extra columns are ignored, and column order may differ between files.

    Raises:
        ValueError: If any file is missing a required column. The message names that file.
    """
    df = _read_columns(spark, paths, file_format, needed=_SHEET_FILE_SCHEMA.names)
    return df.select(
        *(col(field.name).cast(field.dataType) for field in _SHEET_FILE_SCHEMA)
    )


def read_downloads(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Like :func:`read_sheet`, for raw downloads with no export metadata and optional ``account``.

    ``exported_at`` is the file's modification time in UTC, and ``row_id`` is the row's position.
    """
    cells = read_cells(spark, path, file_format)
    return assign_row_ids(cells.withColumn("exported_at", col("modified_at")))


def read_cells(
    spark: SparkSession, paths: str | list[str], file_format: str
) -> DataFrame:
    """Read raw downloads, adding each row's ``file``, ``modified_at`` and position (``place``)."""
    needed = [name for name in SHEET_CELLS_SCHEMA.names if name != "account"]
    return _read_columns(spark, paths, file_format, needed).select(
        *SHEET_CELLS_SCHEMA.names,
        col("_file.file_path").alias("file"),
        to_utc_wall_time(col("_file.file_modification_time")).alias("modified_at"),
        struct("_file.file_block_start", "_line").alias("place"),
    )


def assign_row_ids(cells: DataFrame) -> DataFrame:
    """Assign a sequential ``row_id`` within each export. ``cells`` must have ``exported_at``."""
    numbered = running(
        materialize(cells),
        ["exported_at"],
        ["file", "place"],
        row_id=running_row_number(),
    )
    return numbered.select(*_SHEET_FILE_SCHEMA.names, "file")


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read landed quote responses, one envelope per line."""
    return _read_json(spark, path, PAYLOADS_SCHEMA)


def read_bar_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump of bars with nested metadata, one document per line."""
    return _read_json(spark, path, BARS_SCHEMA)


def _read_json(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).json(paths, mode="FAILFAST")


def _read_columns(
    spark: SparkSession, paths: str | list[str], file_format: str, needed: list[str]
) -> DataFrame:
    """Read the sheet columns as strings, adding ``_file`` metadata and an increasing ``_line``."""
    _validate_format(file_format)
    reader = _read_csv_sheets if file_format == "csv" else _read_json_sheets
    return reader(spark, [paths] if isinstance(paths, str) else paths, needed)


def _read_json_sheets(
    spark: SparkSession, paths: list[str], needed: list[str]
) -> DataFrame:
    """Read JSON sheets, validating each file's union of keys since records may omit null fields."""
    record_keys = array_intersect(lit(needed), json_object_keys("value")).alias("names")
    key_sets = (
        spark.read.text(paths)
        .select("_metadata.file_path", record_keys)
        .dropna()
        .distinct()
    )
    file_keys = array_distinct(flatten(collect_list("names"))).alias("names")
    _require_columns(key_sets.groupBy("file_path").agg(file_keys), needed)
    return _with_file_metadata(
        _read_json(spark, paths, _string_schema(_SHEET_FILE_SCHEMA.names))
    )


def _read_csv_sheets(
    spark: SparkSession, paths: list[str], needed: list[str]
) -> DataFrame:
    """Read CSV sheets, joining in per-file column indexes since Spark maps columns by position."""

    @arrow_udf("array<string>")
    def read_headers(locations: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_read_csv_header, locations.to_pylist())), pa.list_(pa.string())
        )

    files = (
        spark.read.format("binaryFile")
        .load(paths)
        .select("_metadata.file_path", "path")
    )
    headers = materialize(
        files.select("file_path", read_headers("path").alias("names"))
    )
    _require_columns(headers, needed)
    max_columns = headers.agg(F.max(size("names"))).first()[0] or 1
    raw_columns = [f"_{index}" for index in range(max_columns)]
    df = _with_file_metadata(
        spark.read.schema(_string_schema(raw_columns))
        .options(**_CSV_READ_OPTIONS)
        .csv(paths)
    )
    column_indexes = {
        name: (array_position("names", name) - 1).cast("int")
        for name in _SHEET_FILE_SCHEMA.names
    }
    indexes_by_file = headers.withColumns(column_indexes).drop("names")
    joined = join_lookup(
        df.select("*", "_file.file_path"), indexes_by_file, ["file_path"]
    )
    named_columns = (
        get(array(*raw_columns), col(name)).alias(name)
        for name in _SHEET_FILE_SCHEMA.names
    )
    return joined.select(*named_columns, "_file", "_line")


def _read_csv_header(location: str) -> list[str]:
    """Return the first non-blank row of a CSV file without reading the rest."""
    fs, path = resolve_task_file_system(location)
    with io.BufferedReader(fs.open_input_stream(path)) as stream:
        reader = csv.reader(
            io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="")
        )
        return next(filter(None, reader), [])


def _with_file_metadata(df: DataFrame) -> DataFrame:
    line_id = monotonically_increasing_id().alias("_line")
    return df.select("*", df.metadataColumn("_metadata").alias("_file"), line_id)


def _string_schema(names: Collection[str]) -> StructType:
    return record(**dict.fromkeys(names, STRING))


def _require_columns(file_columns: DataFrame, needed: list[str]) -> None:
    """Raise ``ValueError`` for the first file with missing or duplicate columns in ``names``."""
    sheet_columns = F.filter("names", lambda name: name.isin(_SHEET_FILE_SCHEMA.names))
    has_missing = size(array_except(lit(needed), "names")) > 0
    invalid_files = file_columns.filter(
        has_missing | (size(sheet_columns) > size(array_distinct(sheet_columns)))
    )
    for file_path, columns in (
        invalid_files.select("file_path", "names").orderBy("file_path").take(1)
    ):
        if missing := [name for name in needed if name not in columns]:
            raise ValueError(f"{file_path} lacks the columns {', '.join(missing)}")
        duplicates = [
            name for name in _SHEET_FILE_SCHEMA.names if columns.count(name) > 1
        ]
        raise ValueError(f"{file_path} repeats the columns {', '.join(duplicates)}")


def _validate_format(file_format: str) -> None:
    if file_format not in SHEET_FORMATS:
        raise ValueError(f"unknown file format {file_format!r}; use csv or json")
