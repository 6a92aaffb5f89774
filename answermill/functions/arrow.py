"""Arrow UDF wrapper for the few scalar helpers that have no built-in Spark equivalent."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from answermill.workspace import prepare_workers


def in_python(
    helper: Callable[..., object], result_type: pa.DataType, *arguments: Column
) -> Column:
    """Apply `helper` to each row's values, exchanging data with the Python worker in Arrow batches."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(helper, *(column.to_pylist() for column in columns)), result_type
        )

    prepare_workers(SparkSession.active())
    return arrow_udf(apply, from_arrow_type(result_type))(*arguments)
