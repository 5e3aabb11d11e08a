"""Corpus table schemas and DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.text import text_chunk_slices
from leadflow.operators.joins import broadcast_if_small
from leadflow.schemas import BIGINT, TEXT, schema
from leadflow.session import apply_defaults
from leadflow.workspace import checkpoint, resolve_output_folder

TABLES = {
    "documents": schema(
        doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT
    ),
    "labels": schema(doc_id=BIGINT, quality=BIGINT, toxic=BIGINT),
    "benchmark": schema(item_id=BIGINT, text=TEXT),
    "pages": schema(page_id=BIGINT, url=TEXT, html=TEXT),
}

# Spark's default batches of thousands of rows suit short values, but take hundreds of MB with full documents.
BATCH_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

ROW_KEY = "struct<doc_id: bigint, text_hash: bigint>"
_ROW_KEY_BYTES = 64
_NUM_FOLDS = 5


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library defaults and ``BATCH_DEFAULTS`` without overriding existing session settings."""
    for name, value in BATCH_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return apply_defaults(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its schema from ``TABLES``."""
    return (
        configure(spark)
        .read.schema(TABLES[name])
        .parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def sanitize_text(text_col: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def digest(value: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of a string or binary value."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key() -> Column:
    """Build a composite key that tolerates null or duplicate ids; rows with the same id and text share a key."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set; false if ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)


def get_document_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring nulls and other values. Conflicts resolve to 1."""
    typed_df = labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
    return (
        typed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(label) AS label"))
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: str = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, passing it small chunks of complete texts."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_chunk_slices(texts)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(sanitize_text(text_col))


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents on ``row`` keys. Small key sets are broadcast to avoid shuffling the text."""
    key_col = f"row_{uuid.uuid4().hex}"
    keys = checkpoint(keys.select(F.col("row").alias(key_col)).distinct())
    return docs.join(
        broadcast_if_small(keys, keys.count() * _ROW_KEY_BYTES),
        row_key() == F.col(key_col),
        how,
    )


def stored(df: DataFrame, **options: object) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared directory, which uses far less storage than a checkpoint."""
    path = resolve_output_folder(df.sparkSession)
    df.write.options(
        **{"compression": "zstd", "parquet.block.size": 2**24, **options}
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
