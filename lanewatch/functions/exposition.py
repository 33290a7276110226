"""Format the parts of a Prometheus text-format sample line, such as `name{hub_id="A"} 0.5`."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quote_label_value(column: str) -> Column:
    escaped = F.replace(
        F.regexp_replace(column, r'["\\]', r"\\$0"), F.lit("\n"), F.lit(r"\n")
    )
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def format_label_set(**columns: str) -> Column:
    """Format `{label="value",...}` from a mapping of label names to non-null columns."""
    pairs = (
        F.concat(F.lit(f"{label}="), _quote_label_value(column))
        for label, column in columns.items()
    )
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))


def sample_value(value: Column) -> Column:
    """Format a double as a string that round-trips exactly, with infinities as `+Inf` and `-Inf`."""
    return (
        F.when(value == float("inf"), "+Inf")
        .when(value == float("-inf"), "-Inf")
        .otherwise(value.cast("string"))
    )
