"""Arrow UDF wrapper for scalar Python functions that have no Spark built-in equivalent."""

import sys
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_distinct_values(
    func: Callable[..., object], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` once per distinct argument tuple in each Arrow batch. Return null if any argument is null.

    Shared files are mostly duplicates, so memoizing per batch avoids most calls without a shuffle.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)
    # Pickle the function's module by value so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])

    def apply(*batch: pa.Array) -> pa.Array:
        cached_func = cache(func)
        arguments = zip(*(column.to_pylist() for column in batch), strict=True)
        return pa.array(
            [None if None in values else cached_func(*values) for values in arguments],
            arrow_type,
        )

    apply.__name__ = func.__name__
    # Catalyst inlines a deterministic UDF into each filter on its result, which would parse every value twice.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(*columns)
