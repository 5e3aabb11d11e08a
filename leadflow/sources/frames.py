"""Create DataFrames from in-memory records."""

import logging
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

Records = Sequence[Mapping[str, object]]
OptionalSource = DataFrame | Records | None


def from_records(
    spark: SparkSession, records: Records, schema: StructType
) -> DataFrame:
    """Create a small DataFrame from dicts. Keys match case-insensitively; missing fields are null."""
    normalized_records = [
        {name.lower(): value for name, value in record.items()} for record in records
    ]
    columns = {
        name: [record.get(name.lower()) for record in normalized_records]
        for name in schema.names
    }
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )


def resolve_optional_source(
    spark: SparkSession, source: OptionalSource, schema: StructType, source_name: str
) -> DataFrame:
    """Return ``source`` as a DataFrame; if it is ``None``, log a warning and return an empty DataFrame."""
    if isinstance(source, DataFrame):
        return source
    if source is None:
        log.warning("The %s source is absent and counts as empty.", source_name)
    return from_records(spark, source or [], schema)
