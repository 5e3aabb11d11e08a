"""Jobs that run each corpus operator on its input table with production settings, returning one row per item.

Large outputs such as token ids, archives and cleaned texts are reported as checksums.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.arrays import list_values
from leadflow.llm.corpus import is_held_out, read_table, split_words
from leadflow.llm.decontamination import flag_contaminated
from leadflow.llm.near_duplicates import near_duplicate_classes
from leadflow.llm.packing import pack_documents, unpack_sequences
from leadflow.llm.pii import find_personal_data, train_tagger
from leadflow.llm.pii_examples import build_synthetic_examples
from leadflow.llm.pii_patterns import PATTERN_KINDS
from leadflow.llm.quality_model import score_quality, train_quality
from leadflow.llm.quality_rules import BASE_THRESHOLDS, COUNTS, apply_rules
from leadflow.llm.revisits import (
    deduplicate_records,
    resolve_revisits,
    build_response_records,
)
from leadflow.llm.substrings import remove_repeated_passages
from leadflow.llm.token_store import TokenStore
from leadflow.llm.tokens import Vocabulary, checksum
from leadflow.llm.toxicity import estimate_prior, score_toxicity, train_toxicity
from leadflow.llm.warc import read_archives, write_archives
from leadflow.workspace import resolve_output_folder

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
PACKED_END_ID = 1
STORED_END_ID = 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a checksum of the pattern matches."""
    tagged_docs = find_personal_data(
        read_table(spark, data_dir, "documents"),
        train_tagger(build_synthetic_examples(spark)),
    )

    def format_spans(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return tagged_docs.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Negative labels (0) are used only to estimate the class prior."""
    docs = read_table(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir)
    model = train_toxicity(
        docs.filter(~is_held_out()), labels.filter("toxic = 1"), estimate_prior(labels)
    )
    return _to_predictions(score_toxicity(docs, model), MIN_TOXICITY)


def deduplicated_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read them back and return record metadata."""
    archive_dir = f"{resolve_output_folder(spark, out_dir)}/archives"
    write_archives(
        deduplicate_records(
            build_response_records(read_table(spark, data_dir, "pages"))
        ),
        archive_dir,
    )
    return resolve_revisits(read_archives(spark, archive_dir)).selectExpr(
        "page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "refers_to_page_id AS refers_to",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each document piece."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"), Vocabulary(spark, PACKED_END_ID)
    )
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    row_type = pa.struct(dict.fromkeys(columns, pa.int64()))

    def describe_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = [
                (
                    doc_id,
                    start,
                    len(ids),
                    checksum(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                )
                for sequence_id, offset, (
                    doc_id,
                    start,
                    doc_tokens,
                    ids,
                ) in unpack_sequences(batch)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(pieces, row_type))

    return sequences.mapInArrow(
        describe_pieces, ", ".join(f"{name} bigint" for name in columns)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on each document and list the ones it fails."""
    failed_rules = F.col("quality.broken")
    return apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(f"quality.{name}" for name in COUNTS),
        F.arrays_overlap(
            failed_rules, F.lit([rule.metric for rule in BASE_THRESHOLDS])
        ).alias("base_failed"),
        (F.size(failed_rules) == 0).alias("kept"),
        F.array_join(failed_rules, ",").alias("broken_rules"),
    )


def token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids in order, then read them back and return per-document metadata."""
    store = TokenStore(spark, resolve_output_folder(spark, out_dir))
    store.write(
        read_table(spark, data_dir, "documents"), Vocabulary(spark, STORED_END_ID)
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", _checksum_column("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated passages of 35 or more words and return word counts and a checksum of each cleaned text."""
    remaining_text = F.concat_ws(" ", split_words(F.col("text")))
    cleaned_docs = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document for benchmark contamination and list its matches as ``item:start:end``."""
    flagged_docs = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    leaks_expr = "array_join(transform(leaks, leak -> concat_ws(':', leak.item_id, leak.start, leak.end)), ',')"
    return flagged_docs.selectExpr("doc_id", "contaminated", f"{leaks_expr} AS leaks")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the probability that it is high quality."""
    docs = read_table(spark, data_dir, "documents")
    return _to_predictions(
        score_quality(docs, train_quality(docs, training_labels(spark, data_dir))),
        MIN_QUALITY,
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def _to_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _checksum_column(column: str) -> Column:
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids, offsets = list_values(id_lists)
        return pa.array(
            [checksum(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return F.arrow_udf(compute_checksums, "bigint")(column)
