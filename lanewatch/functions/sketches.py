"""Fixed-size sketches that can be merged across tasks, days and micro-batches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch for `hll_sketch_estimate`.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), _REGISTER_BITS
    )
