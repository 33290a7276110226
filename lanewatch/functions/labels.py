"""Expressions for identifiers and metric labels. Strings are never trimmed, case-folded or normalized."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def all_non_empty(*columns: str) -> Column:
    """Return a predicate that matches rows where none of `columns` is null or empty."""
    return reduce(and_, (F.col(column) != "" for column in columns))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def metric_label(text: Column | str, default: str = UNKNOWN) -> Column:
    """Return `text`, or `default` if it is null or empty."""
    return F.coalesce(null_if_empty(text), F.lit(default))


def route_hub_key(route_id: Column | str, hub_id: Column | str) -> Column:
    """Build the `route:hub` key for the delay counters. A null component is rendered as `None`."""
    return F.concat(
        F.coalesce(route_id, F.lit("None")),
        F.lit(":"),
        F.coalesce(hub_id, F.lit("None")),
    )
