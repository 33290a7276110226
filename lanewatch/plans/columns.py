"""Helpers for adding columns without making the query plan expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, no matter how often it is referenced downstream.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It does not push filters below a generator, so the expression is wrapped in one.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of the one-row `summary` to every row, using a scalar subquery instead of a join."""
    summary_struct = summary.select(F.struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")
