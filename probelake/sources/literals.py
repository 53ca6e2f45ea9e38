"""Build DataFrames from driver-side values such as job parameters and counts."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from probelake.schemas import Fields, struct_of


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], fields: Fields
) -> DataFrame:
    """Create a DataFrame from a small number of ``rows``.

    Passing them as an Arrow table embeds them in the query plan, so Spark knows their size and
    does not start a Python worker to read them.
    """
    schema = struct_of(fields)
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
