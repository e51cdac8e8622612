"""Apply revisions to per-area case reports.

Initial reports and revisions are both converted to *versions* of a value. Selecting the latest
version is order-independent and idempotent, so revisions can be merged in arbitrary batches and
safely replayed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.parsing import parse_compact_day
from wordtide.functions.vectors import nested_literal
from wordtide.operators.series import AREA_KEY, date_window, filter_since

VERSION_SCHEMA = (
    "area_id bigint, day date, reported boolean, first_value bigint, "
    "revised_at timestamp_ntz, revision_id bigint, revised_value bigint"
)


def reports_to_versions(reports: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert initial reports to the version schema, passing through ``extra_cols``."""
    return reports.withColumn("day", parse_compact_day("report_date")).selectExpr(
        "area_id",
        "day",
        "true AS reported",
        "positive_increase AS first_value",
        "CAST(NULL AS timestamp_ntz) AS revised_at",
        "CAST(NULL AS bigint) AS revision_id",
        "CAST(NULL AS bigint) AS revised_value",
        *extra_cols,
    )


def revisions_to_versions(revisions: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert revisions to the version schema, passing through ``extra_cols``."""
    return revisions.withColumn("day", parse_compact_day("report_date")).selectExpr(
        "area_id",
        "day",
        "false AS reported",
        "CAST(NULL AS bigint) AS first_value",
        "revised_at",
        "revision_id",
        "positive_increase AS revised_value",
        *extra_cols,
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the initial report and latest revision per area and day, breaking ties by id."""
    revision_sql = (
        "if(revision_id IS NULL, NULL, struct(revised_at, revision_id, revised_value))"
    )
    return (
        versions.groupBy("area_id", "day")
        .agg(
            F.expr("bool_or(reported) AS reported"),
            F.expr("max(first_value) AS first_value"),
            F.expr(f"max({revision_sql}) AS newest"),
        )
        .selectExpr("area_id", "day", "reported", "first_value", "newest.*")
    )


def with_current_value(versions: DataFrame) -> DataFrame:
    """Add the current ``value`` and the merge ``action``. A null revision clears the value."""
    return versions.selectExpr(
        "*",
        "if(revision_id IS NULL, first_value, revised_value) AS value",
        """CASE WHEN revision_id IS NULL THEN 'kept'
                WHEN reported THEN 'updated'
                ELSE 'inserted' END AS action""",
    )


def first_and_revised_series(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each area's ``first`` reported and ``revised`` series, identified by ``figures``."""
    versions = reports_to_versions(reports).unionByName(
        revisions_to_versions(revisions)
    )
    return (
        with_current_value(get_latest_versions(versions))
        .withColumnsRenamed({"first_value": "first", "value": "revised"})
        .unpivot(
            ["area_id", "day", "reported"], ["first", "revised"], "figures", "value"
        )
        .where("reported OR figures = 'revised'")
        .drop("reported")
    )


def reported_sundays(reports: DataFrame, start: date | None = None) -> list[date]:
    """Return the Sundays on or after ``start`` for which any area has a report."""
    dates = reports.select("report_date").distinct()
    days = dates.select(parse_compact_day("report_date").alias("day"))
    return sorted(
        row.day
        for row in filter_since(days, start).where("dayofweek(day) = 1").collect()
    )


def point_in_time_series(
    reports: DataFrame,
    revisions: DataFrame,
    origins: Sequence[date],
    start: date | None = None,
) -> DataFrame:
    """Return ``(area_id, origin, day, value, next_final, label)`` as of each forecast origin.

    ``label`` is the value of the next day known at the origin, and ``next_final`` is the final
    value of the area's next day after all revisions. Versions of a day that arrive between two
    origins are aggregated first, so the number of days and origins bounds an area's row count.
    Each area's history is sorted once and filtered per origin, which avoids sorting the much
    larger output.
    """
    origin_dates = nested_literal(
        [str(origin) for origin in sorted(origins)], "array<date>"
    )
    versions = reports_to_versions(reports, "received_at")
    versions = versions.unionByName(revisions_to_versions(revisions, "received_at"))
    known_on = F.greatest("day", F.to_date("received_at"))
    known_from = F.get(F.filter(origin_dates, lambda origin: origin >= known_on), 0)
    max_date = F.lit(date.max)
    latest_version = F.max(
        F.struct(F.isnotnull("revision_id"), "revised_at", "revision_id", "value")
    )
    versions_by_origin = (
        filter_since(with_current_value(versions), start)
        .groupBy(*AREA_KEY, "day", F.coalesce(known_from, max_date).alias("known_from"))
        .agg(latest_version.alias("version"))
        .repartition(*AREA_KEY)
    )

    as_of_window = Window.partitionBy(*AREA_KEY, "day").orderBy("known_from")
    all_versions_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    later_days_window = Window.partitionBy(*AREA_KEY).orderBy(-F.unix_date("day"))
    later_days_window = later_days_window.rangeBetween(Window.unboundedPreceding, -1)
    validity_intervals = versions_by_origin.withColumns(
        {
            "value": F.max("version").over(as_of_window)["value"],
            "known_until": F.coalesce(
                F.lead("known_from").over(as_of_window), max_date
            ),
            "final": F.max("version").over(all_versions_window)["value"],
        }
    ).withColumn("next_final", F.last("final").over(later_days_window))

    fields = ["day", "value", "next_final"]
    origin = F.col("origin")
    history = F.sort_array(
        F.collect_list(F.struct(*fields, "known_from", "known_until"))
    )
    snapshot = F.filter(
        "spells", lambda x: (x.known_from <= origin) & (origin < x.known_until)
    )
    columns = [F.col("series")[name].alias(name) for name in fields]
    labels = F.slice("series.value", 2, F.size("series")).alias("label")
    return (
        validity_intervals.groupBy(*AREA_KEY)
        .agg(history.alias("spells"))
        .withColumn("origin", F.explode(origin_dates))
        .select(*AREA_KEY, "origin", snapshot.alias("series"))
        .select(
            *AREA_KEY,
            "origin",
            F.inline(F.arrays_zip(*columns, labels)).alias(*fields, "label"),
        )
    )


def label_changes(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the labelled days that revisions add, remove or change, with old and new values.

    Both series are labelled over a single window: the old labels skip days that exist only as
    revisions.
    """
    window = date_window(AREA_KEY)
    next_reported = F.expr("lead(if(reported, struct(first_value), NULL)) IGNORE NULLS")
    versions = reports_to_versions(reports).unionByName(
        revisions_to_versions(revisions)
    )
    return (
        with_current_value(get_latest_versions(versions))
        .select(
            "*",
            F.lead("value").over(window).alias("label"),
            next_reported.over(window).getField("first_value").alias("first_label"),
        )
        .selectExpr(
            "area_id",
            "day",
            """CASE WHEN first_value IS NOT NULL AND first_label IS NOT NULL
                    THEN struct(first_value AS value, first_label AS label) END AS old""",
            "if(value IS NOT NULL AND label IS NOT NULL, struct(value, label), NULL) AS new",
        )
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "area_id",
            "day",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    ELSE 'changed' END AS change""",
            "old.value AS old_value",
            "old.label AS old_label",
            "new.value AS new_value",
            "new.label AS new_label",
        )
    )
