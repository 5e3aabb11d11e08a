"""Storage for a tokenized corpus as Parquet list columns, optimized for selective reads.

The ``tokens`` directory contains one sorted file per ``doc_id`` range, so the documents form a single
token stream. Each row records its ``shard`` and ``shard_offset``. The small ``shards`` table stores
each shard's start offset in the stream, so no task has to compute offsets for the whole corpus.
Small row groups and pages, together with Parquet page indexes, let readers skip to the requested
documents or token positions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.arrays import list_array
from leadflow.llm.corpus import sanitize_text
from leadflow.llm.text import split_batches
from leadflow.llm.tokens import ENCODING_PORTION_BYTES, Vocabulary
from leadflow.operators.joins import broadcast_if_small

_TOKENS_SCHEMA = (
    "doc_id bigint, shard bigint, shard_offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard bigint, shard_start bigint, shard_tokens bigint, longest bigint"
_SHARD_ROW_BYTES = 48


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, compression and sizing options.

    Attributes:
        encoding: ``dictionary`` bit-packs ids to the bit width of the vocabulary in use; ``delta`` bit-packs
            their deltas and needs no dictionary page, which suits very small row groups.
        page_rows: Maximum number of documents per page, the smallest unit a reader can skip.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 2**24
    page_rows: int = 128
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"No such encoding: {self.encoding}")
        return {
            "compression": self.compression,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 2**22,
            "parquet.writer.version": "v2" if self.encoding == "delta" else "v1",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": min(self.page_rows, 16),
        }


class TokenStore:
    """Reads and writes the token files in ``folder``. Reads include ``start``, the global token offset."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenize and write all documents in ascending ``doc_id`` order. Fails if the store already exists.

        Null or empty text produces only the end-of-document token. Every row is written: null ids sort
        first, and rows with the same id are ordered by text hash. Other columns are ignored.
        """
        sort_keys = ("doc_id", F.xxhash64("text"))
        texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        sorted_texts = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("text", sanitize_text())
        )
        tokens = sorted_texts.mapInArrow(
            partial(_encode_shard, vocabulary=vocabulary), _TOKENS_SCHEMA
        )
        tokens.write.options(**layout.options()).parquet(f"{self.folder}/tokens")

        stats = (
            self._tokens()
            .groupBy("shard")
            .agg(F.expr("sum(n_tokens) AS n"), F.expr("max(n_tokens) AS longest"))
        )
        start_expr = "sum(n) OVER (ORDER BY shard) - n AS shard_start"
        stats.selectExpr(
            "shard", start_expr, "n AS shard_tokens", "longest"
        ).write.parquet(f"{self.folder}/shards")

    def documents(self) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids``. ``doc_id`` filters prune files, row groups and pages."""
        return self._placed(self._tokens())

    def metadata(self) -> DataFrame:
        """Return ``documents`` without the ``ids`` column, which is pruned from the scan."""
        return self.documents().drop("ids")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the ``documents`` that overlap the global token range ``[start, stop)``, trimmed to that range."""
        lower = f"{start} - shard_start - longest"
        upper = f"{stop} - shard_start"
        shards = self._shards().filter(
            f"shard_start < {stop} AND shard_start + shard_tokens > {start}"
        )
        first, last = shards.selectExpr(
            f"min(struct(shard, {lower}))", f"max(struct(shard, {upper}))"
        ).first()
        shard = F.col("shard")
        offset = F.col("shard_offset")
        predicate = F.lit(False)
        if first and start < stop:
            predicate = shard.between(first[0], last[0]) & (
                (shard > first[0]) | (offset > first[1])
            )
            predicate &= (shard < last[0]) | (offset < last[1])

        overlapping_docs = self._placed(self._tokens().filter(predicate)).filter(
            f"start + n_tokens > {start}"
        )
        start_expr = f"greatest(start, {start})"
        length_expr = f"least(start + n_tokens, {stop}) - {start_expr}"
        slice_expr = f"slice(ids, {start_expr} - start + 1, {length_expr}) AS ids"
        return overlapping_docs.selectExpr(
            "doc_id", f"{start_expr} AS start", f"{length_expr} AS n_tokens", slice_expr
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.folder}/tokens")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.folder}/shards")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        shards = self._shards()
        joined = tokens.join(
            broadcast_if_small(shards, shards.count() * _SHARD_ROW_BYTES), "shard"
        )
        return joined.selectExpr(
            "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
        )


def _encode_shard(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    shard_offset = 0
    for batch in split_batches(batches, ENCODING_PORTION_BYTES):
        ids, offsets = vocabulary.encoder().encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": np.full(batch.num_rows, TaskContext.get().partitionId()),
                "shard_offset": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": list_array(ids, offsets),
            }
        )
        shard_offset += len(ids)
