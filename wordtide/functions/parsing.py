"""Strict parsing of dates and counts from string columns."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day(timestamp: Column, separator: Literal[" ", "T"]) -> Column:
    """Parse the ``yyyy-MM-dd`` date before any ``separator``, returning null if it is invalid.

    The time and zone offset are ignored, so each row keeps the date recorded by its source.
    """
    is_well_formed = timestamp.rlike(rf"\A(?!0000)\d\d\d\d-\d\d-\d\d(?![^{separator}])")
    return F.when(is_well_formed, timestamp.try_cast("date"))


def parse_count(count: Column) -> Column:
    """Parse a count of one to nine decimal digits. Anything else, such as ``3.0``, becomes null."""
    return F.when(count.rlike(r"\A\d{1,9}\z"), count.try_cast("bigint"))


def try_parse(field: Column, data_type: str) -> Column:
    """Cast a string to ``data_type``, returning null if invalid. ``12.0`` is a valid integer."""
    if data_type == "bigint":
        field = F.when(
            field.contains("."), F.regexp_replace(field, r"\.0*\z", "")
        ).otherwise(field)
    return field.try_cast(data_type)


def parse_or_fail(
    field: Column, data_type: str, field_name: str, source: Column
) -> Column:
    """Parse like ``try_parse``, but fail the job when it evaluates an invalid, non-blank field.

    Null is meaningful (a retracted value, for example), so malformed input must not become null.
    """
    message = F.format_string(
        f"%s: {field_name} is '%s', which is not a {data_type}", source, field
    )
    error_unless_blank = F.when(F.trim(field) != "", F.raise_error(message))
    return F.coalesce(try_parse(field, data_type), error_unless_blank)


def parse_compact_day(column: str) -> Column:
    """Parse a ``yyyyMMdd`` integer column as a date, failing the job on null or invalid values.

    Dropping such a report instead would silently assign the wrong label to the previous one.
    """
    return F.expr(
        f"""coalesce(
            make_date({column} div 10000, {column} div 100 % 100, {column} % 100),
            raise_error(concat('Not a yyyyMMdd date: ', coalesce(string({column}), 'null'))))"""
    )
