"""Readers for CSV files with a header row, quotes escaped by doubling, and multiline fields.

Spark maps CSV fields by position, so each scan needs the header in advance. Batch jobs read the
first line of every file and run one scan per distinct header. Streams require a single header,
which tasks validate at read time.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from wordtide.cluster import configured
from wordtide.functions.parsing import parse_or_fail, try_parse
from wordtide.sources.files import Files, read_file_heads, literal_path
from wordtide.sources.layouts import Layout

CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, Spark launches one file listing task per path.
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_PARTITION_PREFIX = "file_name="


@dataclass(frozen=True)
class Header:
    """A CSV header and its line separator, which is needed to preserve line breaks in fields."""

    names: tuple[str, ...]
    line_end: str = "\n"

    @classmethod
    def of(cls, files: Files, path: str) -> "Header":
        """Read a file's header without loading the whole file."""
        return cls.parse(files.head(path))

    @classmethod
    def parse(cls, head: bytes) -> "Header":
        """Parse the header from the leading bytes of a file."""
        text = head.decode("utf-8-sig", errors="replace")
        line, line_end = re.match(r"[\r\n]*([^\r\n]*)(\r\n|\r|\n)?", text).groups()
        return cls(tuple(next(csv.reader([line]))), line_end or "\n")


def source_file_name() -> Column:
    """Return a column with the logical name of each row's source file.

    This is the file name, or ``x.csv`` for part files in a folder named ``x.csv`` or
    ``file_name=x.csv``. Multiline CSV is not splittable, so very large files should come in parts.
    """
    path = F.col("_metadata.file_path")
    file_name = F.col("_metadata.file_name")
    is_part_file = path.endswith(F.concat(F.lit(".csv/"), file_name))
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    name = _percent_decode(F.when(is_part_file, folder).otherwise(file_name))
    partition_value = _percent_decode(F.substr(name, F.lit(len(_PARTITION_PREFIX) + 1)))
    return F.when(name.startswith(_PARTITION_PREFIX), partition_value).otherwise(name)


class CsvScan(NamedTuple):
    """A scan of files that share a header, read as string columns, with an example file path."""

    header: Header
    fields: DataFrame
    example: str


def scan_csv(spark: SparkSession, patterns: Sequence[str]) -> list[CsvScan]:
    """Group all files under the given paths or globs by header and return one scan per group."""

    def build_scan(header: Header, paths: list[str]) -> CsvScan:
        reader = _configure_positional_reader(spark.read, header).option(
            "recursiveFileLookup", True
        )
        return CsvScan(header, reader.csv(list(map(literal_path, paths))), paths[0])

    n_tasks = min(
        int(spark.conf.get(_LISTING_PARALLELISM_CONF)),
        4 * spark.sparkContext.defaultParallelism,
    )
    with configured(spark, {_LISTING_PARALLELISM_CONF: n_tasks}):
        paths_by_header = defaultdict(list)
        for path, head in read_file_heads(spark, patterns).items():
            paths_by_header[Header.parse(head)].append(path)
        if not paths_by_header:
            raise FileNotFoundError(f"No file matches {', '.join(patterns)}")
        return [build_scan(header, paths) for header, paths in paths_by_header.items()]


def read_csv(spark: SparkSession, patterns: Sequence[str], layout: Layout) -> DataFrame:
    """Read and cast the declared columns found by name in any file, with nulls where missing.

    If the layout requires ``file_name``, it is derived from the file metadata.
    """
    dfs = [_select_declared_columns(scan, layout) for scan in scan_csv(spark, patterns)]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def read_csv_stream(
    spark: SparkSession, reader: DataStreamReader, pattern: str, layout: Layout
) -> DataFrame:
    """Stream CSV files that share the first file's header, or the layout's if none exist yet."""
    files = Files(spark)
    first_path = next(files.data_files(pattern), None)
    header = Header.of(files, first_path) if first_path else Header(tuple(layout.types))
    return _select_declared_columns(
        CsvScan(
            header, _configure_validating_reader(reader, header).csv(pattern), pattern
        ),
        layout,
    )


def _configure_positional_reader(
    reader: DataFrameReader, header: Header
) -> DataFrameReader:
    """Configure a positional schema for a known ``header``, allowing empty or duplicate names."""
    schema = ", ".join(
        f"field_{position} string" for position in range(len(header.names))
    )
    return reader.schema(schema).options(**CSV_OPTIONS, lineSep=header.line_end)


def _configure_validating_reader(
    reader: DataStreamReader, header: Header
) -> DataStreamReader:
    """Configure the reader to validate each file against ``header``; a mismatch fails the task."""
    schema = StructType([StructField(name, StringType()) for name in header.names])
    return reader.schema(schema).options(
        **CSV_OPTIONS, lineSep=header.line_end, enforceSchema=False
    )


def _select_declared_columns(scan: CsvScan, layout: Layout) -> DataFrame:
    header_layout = replace(
        layout, required=[name for name in layout.required if name != "file_name"]
    )
    names = [name.strip() for name in scan.header.names]
    fields = [F.col(f"`{name}`") for name in scan.fields.columns]
    columns = {}
    for name, index in header_layout.locate(names, scan.example).items():
        data_type = layout.types[name]
        if data_type == "string":
            columns[name] = fields[index]
        elif layout.keep_raw:
            columns |= {
                name: try_parse(fields[index], data_type),
                f"raw_{name}": fields[index],
            }
        else:
            source_path = F.col("_metadata.file_path")
            columns[name] = parse_or_fail(
                fields[index], data_type, names[index], source_path
            )
    if "file_name" in layout.required:
        columns["file_name"] = source_file_name()
    if layout.marks_complete:
        columns["complete"] = reduce(and_, map(F.isnotnull, fields))
    return scan.fields.select([column.alias(name) for name, column in columns.items()])


def _percent_decode(encoded: Column) -> Column:
    """Decode the percent-encoding that Spark applies to file paths and partition values."""
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)
