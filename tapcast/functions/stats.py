"""The logistic function and Student's two-sample t-test as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_MARGIN = -700.0
_MIN_P_VALUE = 1e-8


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < float("inf"), value)


def nan_as_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def sigmoid(margin: Column) -> Column:
    """Convert a margin to a probability, returning exactly 0 when the exponential is close to overflow."""
    return F.when(margin < _MIN_MARGIN, 0.0).otherwise(1.0 / (1.0 + F.exp(-margin)))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the log loss (natural log) for a 0/1 label, in a form that cannot overflow."""
    return (
        F.greatest(margin, F.lit(0.0)) - margin * label + F.log1p(F.exp(-F.abs(margin)))
    )


def sample_summary(value: Column) -> Column:
    """Aggregate non-null values into the (size, mean, squares) struct used by the t-test.

    `squares` is the sum of squared deviations. It is set to exactly 0 when all values are equal,
    because merging partial aggregates would otherwise leave rounding error that looks like variance.
    """
    size = F.count(value)
    sum_of_squares = F.when(F.min(value) == F.max(value), 0.0).otherwise(
        F.var_pop(value) * size
    )
    return F.struct(
        size.alias("size"), F.avg(value).alias("mean"), sum_of_squares.alias("squares")
    )


def t_statistic(sample_a: Column, sample_b: Column) -> Column:
    """Compute the pooled-variance t-statistic from two sample summaries.

    The result is positive when `sample_a` has the higher mean, and null if either sample has fewer
    than two values or both have zero variance.
    """
    pooled_variance = (sample_a["squares"] + sample_b["squares"]) / _degrees_of_freedom(
        sample_a, sample_b
    )
    standard_error = F.sqrt(
        pooled_variance * (1.0 / sample_a["size"] + 1.0 / sample_b["size"])
    )
    has_enough_values = (sample_a["size"] >= 2) & (sample_b["size"] >= 2)
    return F.when(
        has_enough_values,
        F.try_divide(sample_a["mean"] - sample_b["mean"], standard_error),
    )


def t_test_p_value(sample_a: Column, sample_b: Column) -> Column:
    """Compute the two-sided p-value of `t_statistic`. Values below 1e-8 are reported as 0.

    The tail of Student's t-distribution is a regularised incomplete beta function. Commons Math,
    which ships with Spark, evaluates it in the JVM for any number of degrees of freedom.
    """
    dof = _degrees_of_freedom(sample_a, sample_b)
    beta_x = nan_as_null(
        F.try_divide(dof, dof + F.pow(t_statistic(sample_a, sample_b), 2))
    )
    beta_method = [
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
    ]
    p_value = F.java_method(*beta_method, beta_x, dof / 2, F.lit(0.5)).cast("double")
    return (
        F.when(beta_x.isNull(), None)
        .when(p_value < _MIN_P_VALUE, 0.0)
        .otherwise(p_value)
    )


def _degrees_of_freedom(sample_a: Column, sample_b: Column) -> Column:
    return (sample_a["size"] + sample_b["size"] - 2).cast("double")
