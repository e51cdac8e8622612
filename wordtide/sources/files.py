"""File listing and marker file utilities built on the session's Hadoop file system."""

import json
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tasks can only load whole files, so they read the first line only for files up to this size.
SMALL_FILE_BYTES = 8 << 20

_HEAD_READERS = 16
_HEAD_BYTES = 8 << 10
# Matches an optional BOM and blank lines, then one line including its full line terminator.
_FIRST_LINE_PATTERN = r"(?s)^(?:\xEF\xBB\xBF)?+[\r\n]*+[^\r\n]++(?:\r?\n|\r(?=.))"
_HIDDEN_PREFIXES = ("_", ".")


class Files:
    """File system operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession) -> None:
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _codecs(self) -> JavaObject:
        factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        return factory(self._settings)

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def matches(self, pattern: str) -> list[str]:
        """List the paths matching a glob, sorted by name."""
        fs, hadoop_path = self._locate(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def matches_backwards(self, pattern: str) -> Iterator[str]:
        """Iterate over the paths matching a glob in reverse name order, fetching each lazily."""
        fs, hadoop_path = self._locate(pattern)
        statuses = fs.globStatus(hadoop_path) or ()
        return (
            statuses[i].getPath().toString() for i in reversed(range(len(statuses)))
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last path matching a glob in name order, or None if nothing matches."""
        return next(self.matches_backwards(pattern), None)

    def data_files(self, pattern: str) -> Iterator[str]:
        """Iterate over the non-hidden, non-empty files matching a glob, recursing into folders."""
        fs, hadoop_path = self._locate(pattern)

        def walk(statuses: Iterable[JavaObject]) -> Iterator[str]:
            for status in statuses:
                path = status.getPath()
                if path.getName().startswith(_HIDDEN_PREFIXES):
                    continue
                if status.isDirectory():
                    yield from walk(fs.listStatus(path))
                elif status.getLen():
                    yield path.toString()

        return walk(fs.globStatus(hadoop_path) or ())

    def holds_parquet(self, folder: str) -> bool:
        """Return whether ``folder`` is a Parquet table, based on the first data file under it."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return False
        statuses = fs.listFiles(hadoop_path, True)
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if name.endswith(".parquet") or ".csv" in name:
                return name.endswith(".parquet")
        return False

    def head(self, path: str) -> bytes:
        """Read a file until past the end of its first line, decompressing if needed."""
        fs, hadoop_path = self._locate(path)
        codec = self._codecs.getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            buffer = b""
            while not re.search(rb"(?s)\S[\r\n].", buffer) and (
                chunk := stream.readNBytes(512)
            ):
                buffer += chunk
            return buffer
        finally:
            stream.close()

    def write_marker(self, path: str, content: dict) -> None:
        """Write a small JSON marker file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_marker(self, path: str) -> dict:
        """Read a JSON marker file; return an empty dict if it is missing or partially written."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return {}
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return {}
        finally:
            stream.close()


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List ``(path, modificationTime, length)`` under a path or glob without reading the files."""
    return (
        spark.read.format("binaryFile")
        .load(pattern, recursiveFileLookup=True)
        .drop("content")
    )


def read_file_heads(spark: SparkSession, patterns: Iterable[str]) -> dict[str, bytes]:
    """Read at least the first line of all ``data_files`` of the globs, keyed and sorted by path.

    Spark tasks list the folders and read the small uncompressed CSV files, which may be numerous.
    The driver opens only the remaining files and those with a very long first line.
    """
    files = Files(spark)
    matches = (path for pattern in patterns for path in files.matches(pattern))
    roots = {
        path for path in matches if not base_name(path).startswith(_HIDDEN_PREFIXES)
    }
    if len(roots) == 1 and files.matches(f"{literal_path(*roots)}/_spark_metadata"):
        # In a streaming sink's folder, Spark would list only the files that the stream wrote.
        roots = set(files.data_files(literal_path(*roots)))
    if not roots:
        return {}

    def is_hidden(path: str) -> bool:
        hidden = False
        while path and path not in roots:
            path, _, name = path.rpartition("/")
            hidden |= name.startswith(_HIDDEN_PREFIXES)
        return hidden and path in roots

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(list(map(literal_path, roots))).where("length > 0")
    is_small_csv = (F.col("length") <= SMALL_FILE_BYTES) & F.col("path").endswith(
        ".csv"
    )
    prefix = F.decode(F.substring("content", 1, _HEAD_BYTES), "ISO-8859-1")
    lines = files_df.where(is_small_csv).select(
        "path", F.regexp_extract(prefix, _FIRST_LINE_PATTERN, 0)
    )
    lines = lines.union(
        files_df.where(~is_small_csv).select("path", F.lit(""))
    ).collect()
    heads = {
        path: line.encode("latin-1")
        for path, line in sorted(lines)
        if not is_hidden(path)
    }
    unread_paths = [path for path, head in heads.items() if not head]
    with ThreadPoolExecutor(_HEAD_READERS) as pool:
        return heads | dict(zip(unread_paths, pool.map(files.head, unread_paths)))


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rsplit("/", 1)[-1]


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
