"""JSON Lines export of leads for downstream systems."""

import uuid

from pyspark.sql import DataFrame

from leadflow.operators.conform import format_timestamps, normalize_missing
from leadflow.sinks.files import SharedFiles


def export_json(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder``, a plain directory of JSON Lines files, and read the export back.

    Timestamps are written as strings and missing values as ``null``. The export is staged in a sibling
    directory and moved into place once complete. The previous export is kept in ``<folder>_versions``.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    records = format_timestamps(normalize_missing(df))
    fs = SharedFiles(spark, folder)
    staging_path = f"{folder}_versions/{uuid.uuid4().hex}"
    records.write.json(staging_path, ignoreNullFields=False)
    if fs.exists(folder):
        fs.move(folder, f"{staging_path}-replaced")
    fs.move(staging_path, folder)
    return spark.read.json(folder, records.schema)
