"""Maintain a table of all case reports, each linked to the next report for its area.

Linking a new report requires only the previous and next reports, however far apart they are. A
calendar bitmap index (one bit per area and day) locates them, so a batch reads no other history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.cluster import materialize
from wordtide.operators.examples import AREA_DAY_KEY
from wordtide.operators.series import AREA_KEY, with_next_report
from wordtide.sources.dated_table import DatedTable
from wordtide.streaming.batches import get_stream_table

LINK_SCHEMA = "area_id bigint, day date, value bigint, label bigint, label_day date"

_CALENDAR_SCHEMA = "area_id bigint, first_day date, reported bigint"
# Days covered by one bigint bitmap, leaving the sign bit unset.
_DAYS_PER_BITMAP = 62


def _build_calendar_bitmaps(reports_df: DataFrame) -> DataFrame:
    bit_offset = f"pmod(unix_date(day), {_DAYS_PER_BITMAP})"
    grouped = reports_df.groupBy(
        *AREA_KEY, F.expr(f"date_sub(day, {bit_offset}) AS first_day")
    )
    return grouped.agg(F.expr(f"bit_or(shiftleft(1L, {bit_offset})) AS reported"))


def _get_new_and_adjacent_keys(new_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return ``(area_id, day)`` for each new report and its previous and next stored reports."""

    def mask_before(day: str) -> str:
        return f"(shiftleft(1L, least(greatest(datediff({day}, first_day), 0), {_DAYS_PER_BITMAP})) - 1)"

    def highest_bit_to_date(bitmap: str) -> str:
        return f"date_add(first_day, length(bin(nullif({bitmap}, 0))) - 1)"

    return (
        new_df.join(calendar_df, list(AREA_KEY), "left")
        .selectExpr(
            "*",
            f"reported & {mask_before('day')} AS earlier",
            f"reported & ~{mask_before('day + 1')} AS later",
        )
        .groupBy(*AREA_DAY_KEY)
        .agg(
            F.expr(f"max({highest_bit_to_date('earlier')}) AS before"),
            F.expr(f"min({highest_bit_to_date('later & -later')}) AS after"),
        )
        .selectExpr(
            *AREA_KEY, "explode(array_compact(array(before, day, after))) AS day"
        )
    )


def _compute_changed_links(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Recompute links and return the rows that changed.

    A report whose next report is not in the inputs keeps its existing link.
    """
    existing_df = existing_df.selectExpr(
        *AREA_DAY_KEY, "value", "struct(value, label, label_day) AS old"
    )
    # Each input has one row per area and day, so the groupBy and window share one shuffle by area.
    reports_df = (
        existing_df.unionByName(new_df, allowMissingColumns=True)
        .repartition(*AREA_KEY)
        .groupBy(*AREA_DAY_KEY)
        .agg(F.max("value").alias("value"), F.max("old").alias("old"))
    )
    next_day = F.least("label_day", "old.label_day")
    label = F.when(F.col("label_day") == next_day, F.col("label")).otherwise(
        F.col("old.label")
    )
    relinked_df = with_next_report(reports_df, AREA_KEY).withColumns(
        {"label": label, "label_day": next_day}
    )
    return relinked_df.where("old IS DISTINCT FROM struct(value, label, label_day)")


def link_reports(series_df: DataFrame, output: str, batch_id: int) -> DatedTable:
    """Upsert a batch of ``(area_id, day, value)`` rows into the stream's linked reports table."""
    spark = series_df.sparkSession
    links_table = get_stream_table(
        spark, output, "linked_reports", LINK_SCHEMA, AREA_DAY_KEY
    )
    calendar_table = DatedTable(
        spark,
        f"{output}/calendar",
        _CALENDAR_SCHEMA,
        [*AREA_KEY, "first_day"],
        "bit_or",
        period=None,
    )
    new_df = materialize(series_df.select(*AREA_DAY_KEY, "value"))
    keys_df = materialize(_get_new_and_adjacent_keys(new_df, calendar_table.read()))
    links_table.apply(
        batch_id, _compute_changed_links(links_table.read_matching(keys_df), new_df)
    )
    calendar_table.apply(batch_id, _build_calendar_bitmaps(new_df))
    return links_table
