"""Batch and streaming readers for job inputs.

An input is a DataFrame or a path. A folder of Parquet files, or a path or glob that ends in
``.parquet``, is read as Parquet; anything else is read as CSV with a header. Columns are always
resolved by name and cast to their declared types, so tables written by ingest, merge and streaming
jobs are also valid inputs.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, StringType, StructField

from wordtide.cluster import broadcast_if_small
from wordtide.functions.parsing import parse_or_fail
from wordtide.functions.vectors import nested_literal
from wordtide.sources.csv_files import source_file_name, read_csv_stream, read_csv
from wordtide.sources.dated_table import DatedTable
from wordtide.sources.files import Files, list_files, literal_path
from wordtide.sources.layouts import STOP_WORDS, Layout
from wordtide.sources.tables import create_empty_df

Source = str | DataFrame

_DATE_FORMATS = {"string": "yyyy-MM-dd", "bigint": "yyyyMMdd"}


def _is_csv(spark: SparkSession, source: Source) -> bool:
    if isinstance(source, DataFrame):
        return False
    return not (source.endswith(".parquet") or Files(spark).holds_parquet(source))


def _cast_to_declared_type(
    field: StructField, name: str, layout: Layout, source_name: str
) -> Column:
    """Cast a column to the type declared for ``name``, formatting dates as in the input files."""
    column = F.col(f"`{field.name}`")
    data_type = layout.types[name]
    if field.dataType.simpleString() in (data_type, layout.parsed.get(name)):
        return column
    if isinstance(field.dataType, StringType):
        return parse_or_fail(column, data_type, field.name, F.lit(source_name))
    if isinstance(field.dataType, DatetimeType) and data_type in _DATE_FORMATS:
        column = F.date_format(column, _DATE_FORMATS[data_type])
    return column.cast(data_type)


def _completeness_flag(df: DataFrame) -> Column:
    """Return the stored completeness column if present; otherwise flag rows without nulls."""
    for candidate in (("complete", "boolean"), ("n_complete", "bigint")):
        if candidate in df.dtypes:
            return F.col(candidate[0])
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in df.columns)).alias(
        "complete"
    )


def read_input(spark: SparkSession, source: Source, layout: Layout) -> DataFrame:
    """Read the ``layout`` columns present in ``source``; raise if a required one is missing."""
    source_name = source if isinstance(source, str) else "The DataFrame"
    if isinstance(source, str) and (table := DatedTable.open(spark, source)):
        source = table.read()
    if _is_csv(spark, source):
        return read_csv(spark, [source], layout)
    df = spark.read.parquet(source) if isinstance(source, str) else source
    columns = [
        _cast_to_declared_type(df.schema[position], name, layout, source_name).alias(
            name
        )
        for name, position in layout.locate(df.columns, source_name).items()
    ]
    return df.select(
        *columns, *[_completeness_flag(df)] if layout.marks_complete else []
    )


def read_new_files(
    spark: SparkSession, source: Source, layout: Layout, processed_df: DataFrame
) -> DataFrame:
    """Like ``read_input``, but skip the files in the ``file_name`` column of ``processed_df``.

    Processed CSV files are never opened, so a run reads only newly arrived data.
    """
    processed_df = broadcast_if_small(processed_df.select("file_name"))
    if not _is_csv(spark, source):
        return read_input(spark, source, layout).join(
            processed_df, "file_name", "left_anti"
        )
    files_df = list_files(spark, source).select(
        "path", source_file_name().alias("file_name")
    )
    new_files_df = files_df.join(processed_df, "file_name", "left_anti")
    paths = [literal_path(row.path) for row in new_files_df.collect()]
    return (
        read_csv(spark, paths, layout)
        if paths
        else create_empty_df(spark, layout.schema)
    )


def read_stop_words(spark: SparkSession, source: Source | None) -> DataFrame:
    """Read a ``word`` column from ``source``, defaulting to Spark's English stop words."""
    if source is not None:
        return read_input(spark, source, STOP_WORDS)
    default_words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.tvf.explode(nested_literal(default_words, "array<string>")).toDF(
        "word"
    )


def read_stream(
    spark: SparkSession,
    source: Source,
    layout: Layout,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that arrive under a glob, using the declared schema.

    All files in a stream must have the same columns: those of the first existing file, or all
    declared columns if there is none. A mismatched CSV header fails the batch to avoid misreads.
    """
    if isinstance(source, DataFrame):
        return read_input(spark, source, layout)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_csv(spark, source):
        return read_csv_stream(
            spark, reader.option("recursiveFileLookup", True), source, layout
        )
    first_file = next(Files(spark).data_files(source), None)
    columns = (
        spark.read.parquet(literal_path(first_file)).columns
        if first_file
        else list(layout.types)
    )
    positions = layout.locate(columns, source)
    schema = ", ".join(
        f"{columns[i]} {layout.types[name]}" for name, i in positions.items()
    )
    return reader.schema(schema).parquet(source).toDF(*positions)
