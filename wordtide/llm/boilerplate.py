"""Remove lines repeated on a large fraction of a host's pages, using only built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.expressions import count_at_most
from wordtide.llm.frames import unpack_row, stored, checkpoint_for_join, pack_row

# Leading and trailing whitespace to ignore when comparing lines.
_WHITESPACE = " \t\r\x0b\x0c"


def _split_lines(text_col: str) -> Column:
    return F.split(text_col, "\n")


def _line_hash(line: Column) -> Column:
    """Return a 64-bit hash of the trimmed line, or null if it is blank."""
    trimmed = F.btrim(line, F.lit(_WHITESPACE))
    return F.nullif(F.xxhash64(trimmed), F.xxhash64(F.lit("")))


def _host_join_key(host_col: str) -> Column:
    """Wrap the host in a struct to make a null-safe join key."""
    return F.struct(F.col(host_col).alias("host")).alias("site")


def find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int, host_col: str, text_col: str
) -> DataFrame:
    """Return ``(site, line_hash, n_pages, ratio)`` for the lines ``strip_boilerplate`` removes."""
    if not 0 < max_ratio <= 1 or min_pages < 1:
        raise ValueError("max_ratio must be in (0, 1], and min_pages positive")
    page_counts = pages.groupBy(_host_join_key(host_col)).agg(
        F.count("*").alias("host_pages")
    )
    line_hashes = F.array_distinct(
        F.array_compact(F.transform(_split_lines("text"), _line_hash))
    )
    return (
        pages.select(_host_join_key(host_col), F.col(text_col).alias("text"))
        .select("site", F.explode(line_hashes).alias("line_hash"))
        .groupBy("site", "line_hash")
        .agg(F.count("*").alias("n_pages"))
        .where(F.col("n_pages") >= min_pages)
        .join(
            checkpoint_for_join(page_counts.where(F.col("host_pages") >= min_pages)),
            "site",
        )
        .selectExpr("site", "line_hash", "n_pages", "n_pages / host_pages AS ratio")
        .where(F.col("ratio") > max_ratio)
    )


def strip_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.02,
    min_pages: int = 5,
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Remove boilerplate lines from each page and add ``n_lines`` and ``n_dropped`` columns.

    A line is boilerplate for a host if the fraction of that host's pages containing it exceeds
    ``max_ratio``. It must also appear on at least ``min_pages`` pages, so small sites do not lose
    all their content. Lines are split on line feeds and compared without leading or trailing
    whitespace. Blank lines are kept, and retained lines keep their order and exact content.

    Only line hashes are shuffled for counting. A host has fewer boilerplate lines than its mean
    lines per page divided by ``max_ratio``, regardless of page count, so the full list is joined
    to each page.

    Each row counts as a page, including duplicates, and null hosts are grouped as one site. Null
    text stays null and has zero lines; text that is all boilerplate becomes empty. Long texts are
    not truncated. Other columns pass through unless an output column has the same name. Empty
    input produces empty output.
    """
    # Materialize the lines first so Spark can split skewed hosts in the join that computes them.
    boilerplate_lines = stored(
        find_boilerplate_lines(pages, max_ratio, min_pages, host_col, text_col)
    )
    hashes_by_site = boilerplate_lines.groupBy("site").agg(
        F.sort_array(F.collect_list("line_hash")).alias("listed")
    )

    def null_if_boilerplate(line: Column, line_hash: Column) -> Column:
        boilerplate_hashes = F.col("listed")
        candidate_hash = F.get(
            boilerplate_hashes, count_at_most(boilerplate_hashes, line_hash) - 1
        )
        return F.when(candidate_hash == line_hash, None).otherwise(line)

    content_lines = F.array_compact(
        F.zip_with("lines", F.transform("lines", _line_hash), null_if_boilerplate)
    )
    cleaned_df = (
        pages.select(pack_row(), _host_join_key(host_col))
        .join(checkpoint_for_join(hashes_by_site), "site", "left")
        .withColumn("lines", _split_lines(f"row.{text_col}"))
        .withColumn("kept", content_lines)
    )
    n_lines, n_kept = (
        F.coalesce(F.array_size(name), F.lit(0)) for name in ("lines", "kept")
    )
    output_cols = {
        text_col: F.array_join("kept", "\n"),
        "n_lines": n_lines.cast("long"),
        "n_dropped": (n_lines - n_kept).cast("long"),
    }
    return unpack_row(cleaned_df, output_cols)
