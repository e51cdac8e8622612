"""Correlation and regression statistics for a single predictor ``x`` and target ``y``.

The formulas use the *moment columns* produced by ``moments``: ``n_days``, ``sum_x``, ``sum_y`` and
the centred sums of squares and products ``sxx``, ``syy`` and ``sxy``, each scaled by ``n_days``.
For integer data these are also integers. Computing them with Spark's numerically stable aggregates
and rounding therefore makes them exact up to about 1e14, so detecting ties, constants and perfect
fits does not depend on row order. Larger values are limited to double precision, but cannot
overflow.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

EPSILON = 1e-9

_HAS_VARIANCE_SQL = "sxx > 0 AND syy > 0"
_UNEXPLAINED_VARIATION_SQL = (
    "if(sxx * syy - sxy * sxy > 1e-13 * sxx * syy, sxx * syy - sxy * sxy, 0)"
)
_BETA_JAVA_CLASS = "org.apache.commons.math3.special.Beta"


def moments(x: str, y: str, window: WindowSpec | None = None) -> list[Column]:
    """Return the moment columns of two integer columns, for use in ``agg`` or over ``window``.

    ``x`` and ``y`` must be null on the same rows; those rows are excluded.
    """

    def agg_expr(sql: str) -> Column:
        return F.expr(sql) if window is None else F.expr(sql).over(window)

    n_days = agg_expr(f"count({x})")
    scale = n_days * n_days
    return [
        n_days.alias("n_days"),
        agg_expr(f"sum(double({x}))").alias("sum_x"),
        agg_expr(f"sum(double({y}))").alias("sum_y"),
        F.rint(scale * agg_expr(f"var_pop({x})")).alias("sxx"),
        F.rint(scale * agg_expr(f"var_pop({y})")).alias("syy"),
        F.rint(scale * agg_expr(f"covar_pop({x}, {y})")).alias("sxy"),
    ]


def sparse_moment(x: str, y: str) -> Column:
    """Aggregate a centred moment, such as ``sxy``, from sparse data that omits all-zero days.

    Each row must include ``n_days``, the total number of days including the omitted ones.
    """
    return F.expr(
        f"""rint(max(n_days) * count(*) * covar_pop({x}, {y})
            + sum(double({x})) * sum(double({y})) * (max(n_days) - count(*)) / count(*))"""
    )


def pearson_r() -> Column:
    """Compute Pearson's r from the moment columns; null if either variable is constant."""
    return F.expr(
        f"CASE WHEN {_HAS_VARIANCE_SQL} THEN greatest(-1, least(1, sxy / sqrt(sxx * syy))) END"
    )


def r_squared() -> Column:
    """Compute R-squared from the moment columns; null if either variable is constant."""
    return F.expr(
        f"CASE WHEN {_HAS_VARIANCE_SQL} THEN least(1, sxy * sxy / (sxx * syy)) END"
    )


def f_value() -> Column:
    """Compute the regression F statistic from the moment columns.

    Returns infinity for a perfect fit, and null for a constant variable or fewer than three days.
    """
    return F.expr(
        f"""CASE WHEN {_HAS_VARIANCE_SQL} AND n_days >= 3 THEN
            coalesce(try_divide((n_days - 2) * sxy * sxy, {_UNEXPLAINED_VARIATION_SQL}), double('inf')) END"""
    )


def p_value(statistic: str = "f_value", n_days: str = "n_days") -> Column:
    """Compute the upper tail probability of ``statistic`` under F(1, ``n_days`` - 2).

    Uses the regularized incomplete beta function from Commons Math, which ships with Spark and
    retains its relative accuracy for very small tail probabilities.
    """
    dof = f"double({n_days} - 2)"
    return F.expr(f"""CASE WHEN {statistic} IS NOT NULL THEN double(java_method(
            '{_BETA_JAVA_CLASS}', 'regularizedBeta',
            {dof} / ({dof} + {statistic}), {dof} / 2, 0.5D)) END""")


def line_slope() -> Column:
    """Compute the least-squares slope from the moment columns; 0 if ``x`` is constant."""
    return F.expr("if(sxx > 0, sxy / sxx, 0D)")


def line_intercept() -> Column:
    """Compute the least-squares intercept corresponding to ``line_slope``."""
    return F.expr(
        "if(sxx > 0, (sum_y * sxx - sum_x * sxy) / (n_days * sxx), try_divide(sum_y, n_days))"
    )


def line_rmse() -> Column:
    """Compute the RMSE of the least-squares fit from the moment columns."""
    return F.expr(
        f"try_divide(sqrt(if(sxx > 0, {_UNEXPLAINED_VARIATION_SQL} / sxx, syy)), n_days)"
    )


def correlation(x: str, y: str) -> Column:
    """Aggregate two numeric columns into their Pearson correlation; null if either is constant."""
    return F.expr(f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y})))")


def rms_difference(x: str, y: str, window: WindowSpec | None = None) -> Column:
    """Compute the root mean squared difference of two columns, in ``agg`` or over ``window``."""
    mean_square = F.expr(f"avg(pow(double({x}) - {y}, 2))")
    return F.sqrt(mean_square if window is None else mean_square.over(window))


def score_sort_key(score: str) -> Column:
    """Return a sort key that treats scores equal to nine decimal places as ties."""
    return F.expr(f"rint({score} * 1e9)")


def snap_to_zero(*columns: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces floating-point noise near zero with 0."""
    return {
        name: F.expr(f"if(abs({name}) < {EPSILON}, 0D, {name})") for name in columns
    }
