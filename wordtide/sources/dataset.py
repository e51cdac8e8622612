"""Access to a folder of input tables, each stored as ``<table>.parquet`` or ``<table>.csv``."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wordtide.sources import layouts
from wordtide.sources.csv_files import read_csv
from wordtide.sources.files import Files


def _table_property(name: str, layout: layouts.Layout) -> cached_property:
    return cached_property(lambda dataset: dataset.read(name, layout))


@dataclass(frozen=True)
class Dataset:
    """The tables under ``folder`` as lazily loaded attributes. Only accessed tables must exist."""

    spark: SparkSession
    folder: str

    posts = _table_property("posts", layouts.POSTS)
    unigrams = _table_property("unigrams", layouts.UNIGRAMS)
    daily_cases = _table_property("daily_cases", layouts.DAILY_CASES)
    area_cases = _table_property("area_cases", layouts.AREA_CASES)
    case_revisions = _table_property("case_revisions", layouts.CASE_REVISIONS)
    stop_words = _table_property("stop_words", layouts.STOP_WORDS)
    candidate_terms = _table_property("candidate_terms", layouts.TERM_LIST)
    feature_terms = _table_property("feature_terms", layouts.TERM_LIST)

    @cached_property
    def _files(self) -> Files:
        return Files(self.spark)

    def path(self, table: str) -> str:
        """Return the path to the file or folder for ``table``, preferring Parquet over CSV."""
        for suffix in ("parquet", "csv"):
            if self._files.exists(path := f"{self.folder}/{table}.{suffix}"):
                return path
        raise FileNotFoundError(
            f"{self.folder} has neither {table}.parquet nor {table}.csv"
        )

    def read(self, table: str, layout: layouts.Layout) -> DataFrame:
        """Read Parquet with exactly the declared schema, or CSV with any compatible header."""
        path = self.path(table)
        if path.endswith(".csv"):
            return read_csv(self.spark, [path], layout)
        return self.spark.read.schema(layout.schema).parquet(path)
