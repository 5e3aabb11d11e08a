"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.corpus import configure, read_table, stored
from leadflow.llm.decontamination import drop_contaminated
from leadflow.llm.jobs import MIN_QUALITY, PACKED_END_ID, training_labels
from leadflow.llm.near_duplicates import drop_near_duplicates
from leadflow.llm.packing import pack_documents
from leadflow.llm.pii import redact, train_tagger
from leadflow.llm.pii_examples import build_synthetic_examples
from leadflow.llm.quality_model import drop_low_quality, train_quality
from leadflow.llm.tokens import Vocabulary


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter out low-quality documents."""
    return drop_low_quality(
        docs, train_quality(docs, training_labels(spark, sf_dir)), MIN_QUALITY
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    configure(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute ``n_chars``."""
    redacted_df = redact(docs, train_tagger(build_synthetic_examples(configure(spark))))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into 2,048-token sequences, each with its source ``doc_ids``."""
    sequences_df = pack_documents(docs, Vocabulary(configure(spark), PACKED_END_ID))
    return sequences_df.withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising the output between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
