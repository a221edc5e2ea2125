"""Read UTF-8 CSV exports, resolving columns by name from each file's header."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    length,
    lit,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from ordermill.functions.times import parse_time
from ordermill.operators.joins import union_by_name
from ordermill.schemas import Entity
from ordermill.session import run_concurrently
from ordermill.sources import folders

# RFC 4180: inner quotes are doubled and a backslash is an ordinary character.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_MAX_HEADER_BYTES = 1 << 15


@dataclass(frozen=True)
class _Header:
    """A CSV file's header line and line terminator."""

    line: str
    terminator: str

    @property
    def names(self) -> list[str]:
        fields = next(csv.reader([self.line]))
        return [
            name.strip().lower() or f"_c{index}" for index, name in enumerate(fields)
        ]


def cast_text_columns(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Cast string columns to their declared types; invalid values become null.

    Spark's CSV reader could cast them itself, but it would parse ``12,90`` as 1290.
    """
    return raw_df.withColumns(
        {
            name: (
                parse_time(name) if dtype == "timestamp" else col(name).try_cast(dtype)
            )
            for name, dtype in entity.columns.items()
            if dtype != "string"
        }
    )


def read_csv(
    spark: SparkSession, path: str, entity: Entity, multi_line: bool = True
) -> DataFrame:
    """Read a CSV file, folder or glob as typed rows. Empty and unparseable values become null.

    Columns may come in any order and case. Undeclared columns are appended as strings, and a file
    missing a declared column is rejected. Records must use the same terminator as their header.

    Quoted fields may contain line breaks, so each file is read by one task. For exports without
    such fields, ``multi_line=False`` makes files splittable and fails on an unclosed quote.
    """
    paths = sorted(map(unquote, spark.read.text(path).inputFiles()))
    return read_csv_files(spark, paths, entity, multi_line)


def read_csv_files(
    spark: SparkSession, paths: Sequence[str], entity: Entity, multi_line: bool = True
) -> DataFrame:
    """Read a list of files like ``read_csv``. Files with the same header share one scan."""
    paths_by_header: dict[_Header, list[str]] = defaultdict(list)
    headers = run_concurrently(spark, partial(_read_header, spark, entity), paths)
    for path, header in zip(paths, headers, strict=True):
        if header:
            paths_by_header[header].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", path))
    schema_df = spark.range(0).selectExpr(
        *(f"string(null) AS {name}" for name in entity.columns)
    )
    dfs = [
        _read_string_columns(spark, files, header, multi_line)
        for header, files in paths_by_header.items()
    ]
    return cast_text_columns(union_by_name([schema_df.limit(0), *dfs]), entity)


def stream_file_paths(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each file that lands in a folder, without opening the files."""
    reader = spark.readStream.format("binaryFile")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    schema = "path string, modificationTime timestamp, length long, content binary"
    return reader.schema(schema).load(folder).select("path")


def _read_header(spark: SparkSession, entity: Entity, path: str) -> _Header | None:
    """Read and validate a file's header. Return None if the file is empty."""
    first_bytes = folders.read_first_bytes(spark, path, _MAX_HEADER_BYTES)
    if not first_bytes:
        return None
    line, terminator = re.match(rb"([^\r\n]*)(\r\n|\r|\n|)", first_bytes).groups()
    if len(line) == _MAX_HEADER_BYTES:
        raise ValueError(f"{path} does not begin with a header")
    header = _Header(line.decode("utf-8-sig"), terminator.decode() or "\n")
    if missing := [name for name in entity.columns if name not in header.names]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    if len(set(header.names)) < len(header.names):
        raise ValueError(f"{path} names a column twice")
    return header


def _read_string_columns(
    spark: SparkSession, paths: list[str], header: _Header, multi_line: bool
) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in header.names])
    reader = spark.read.option("lineSep", header.terminator)
    if multi_line:
        return reader.options(**CSV_DIALECT).csv(paths, schema, multiLine=True)
    line = col("value")
    quote_count = length(line) - length(replace(line, lit('"')))
    error_message = concat(lit("unclosed quote in "), col("_metadata.file_path"))
    record = when(quote_count % 2 == 0, line).otherwise(raise_error(error_message))
    fields = from_csv(record, lit(schema.json()), CSV_DIALECT).alias("fields")
    return (
        reader.text(paths)
        .filter(~line.isin("", header.line))
        .select(fields)
        .select("fields.*")
    )
