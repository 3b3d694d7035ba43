"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2**14 registers take 16 KB and give a standard error of 0.8%. Small counts are nearly exact.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch, ignoring nulls and empty strings."""
    return hll_sketch_agg(value, _HLL_LG_CONFIG_K)
