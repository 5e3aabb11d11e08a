"""Fuzzy text joins that use blocking and MinHash LSH to avoid comparing all pairs."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from leadflow import kernels
from leadflow.operators.conform import union_by_name
from leadflow.operators.dedup import count_keys
from leadflow.operators.graph import label_nodes
from leadflow.operators.joins import lookup_join, tiled_join
from leadflow.schemas import BIGINT, INT, schema
from leadflow.session import get_shuffle_partitions
from leadflow.workspace import checkpoint, checkpoint_with_metrics

MIN_SIMILARITY = 0.8
# Two texts at exactly MIN_SIMILARITY collide in at least one LSH band with 99% probability.
BANDS, HASHES_PER_BAND = 40, 10
# Larger buckets are split into tiles with about this many rows on each side.
BUCKET_ROWS = 500
# Maximum direct comparisons per text within a block; larger blocks are joined on deletion hashes.
BLOCK_TEXTS = 32

_BLOCK_KEY = ("block", "head", "tail")
_BITMAP = [f"bits{word}" for word in range(kernels.BITMAP_WORDS)]


def find_one_edit_pairs(
    left: DataFrame, right: DataFrame, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Find all pairs at edit distance 1 between two single-column DataFrames of distinct texts.

    ``edit`` describes the left text relative to the right: ``extra``, ``missing``, ``replaced`` or ``swapped``.
    Matching texts differ in only one of three segments, so they share a blocking key and are compared within
    that block. Oversized blocks are instead joined on single-character deletions within the segment, which only
    match texts within edit distance 2, at any table size. ``block_texts`` affects the plan, not the result.
    """
    blocks_a = _blocks(left.toDF("a"))
    blocks_b = _blocks(right.toDF("b"))
    skewed_keys = (
        count_keys(blocks_a, _BLOCK_KEY)
        .filter(f"occurrences > {block_texts}")
        .select(*_BLOCK_KEY)
    )
    small_blocks, large_blocks = (
        lookup_join(blocks_a, skewed_keys, _BLOCK_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    # An oversized block is joined as one row with a null text, which selects its right texts without pairing them.
    # Spark estimates an exploded DataFrame's size from its input; the hint prevents a broadcast based on that estimate.
    candidates = (
        union_by_name(small_blocks, skewed_keys)
        .hint("merge")
        .join(blocks_b.select("block", "b"), "block")
    )
    compared = _with_edit_type(
        candidates.filter(F.isnull("a") | _either_half_matches())
    ).filter("a IS NULL OR edit IS NOT NULL")
    first_pass = checkpoint(union_by_name(compared, large_blocks).drop("block"))

    deletion_pairs = _with_edit_type(
        _join_on_deletion_hashes(
            first_pass.filter("b IS NULL"), first_pass.filter("a IS NULL")
        )
    )
    pairs = (
        union_by_name(first_pass, deletion_pairs)
        .filter("edit IS NOT NULL")
        .select("a", "b", "edit")
    )
    return pairs.distinct().toDF(*left.columns, *right.columns, "edit")


def find_similar_pairs(texts: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Find pairs ``id_a`` < ``id_b`` whose ``text`` has a trigram Jaccard ``similarity`` of at least ``MIN_SIMILARITY``.

    Identical texts are deduplicated before the search and always matched. Other candidates come from MinHash
    buckets, where a bitmap filter in the join discards most false positives before exact similarity is computed.
    Texts must have at least three characters. ``bucket_rows`` affects the plan, not the result.
    """
    sketches, max_copies = _sketch_texts(texts)
    pairs = union_by_name(
        _find_similar_texts(sketches, bucket_rows).drop("a", "b"),
        sketches.filter("copies > 1").selectExpr(
            "text AS text_a", "text AS text_b", "1D AS similarity"
        ),
    )
    return _expand_to_id_pairs(pairs, texts, max_copies)


def cluster_similar_texts(
    texts: DataFrame, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Assign each ``id`` a ``group_id``: the lowest id in its connected component of ``find_similar_pairs`` matches.

    Duplicate texts are never expanded into pairs, so the result grows linearly with the input.
    """
    sketches, _ = _sketch_texts(texts)
    clusters = label_nodes(
        sketches.selectExpr("text_id AS node", "text"),
        _find_similar_texts(sketches, bucket_rows),
    )
    return lookup_join(texts, clusters, "text").selectExpr(
        "id", "component AS group_id"
    )


def _find_similar_texts(sketches: DataFrame, bucket_rows: int) -> DataFrame:
    """Return matching text id pairs ``a`` < ``b``, with both texts and their exact Jaccard ``similarity``."""
    pairs = _find_candidate_pairs(sketches, bucket_rows)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            sketches.selectExpr(f"text_id AS {side}", f"text AS text_{side}"),
            side,
            "inner",
        )
    grams_a = _trigrams("text_a")
    grams_b = _trigrams("text_b")
    similarity = F.expr(
        f"size(array_intersect({grams_a}, {grams_b})) / size(array_union({grams_a}, {grams_b}))"
    )
    return pairs.withColumn("similarity", similarity).filter(
        F.col("similarity") >= MIN_SIMILARITY
    )


def _blocks(texts: DataFrame) -> DataFrame:
    """Generate a blocking key, ``block``, per text segment by hashing the ``head`` and ``tail`` characters around it.

    The segments are the first quarter, the second quarter and the rest. Suffixes such as email domains are often
    shared, so every key includes part of the first half. Segments overlap by one character to catch transpositions
    across a boundary. Each text is also split as if it were one character shorter, so that any two texts within
    one edit have a segmentation in common.
    """
    (text,) = texts.columns
    quarter_lengths_sql = (
        f"array_distinct(array(length({text}) DIV 4, (length({text}) - 1) DIV 4))"
    )
    segments_sql = ", ".join(
        f"struct(int({start} * quarter) AS head, int(greatest({4 - end} * quarter - 1, 0)) AS tail)"
        for start, end in ((0, 1), (1, 2), (2, 4))
    )
    return (
        texts.dropna()
        .selectExpr(text, f"explode({quarter_lengths_sql}) AS quarter")
        .selectExpr(text, f"inline(array({segments_sql}))")
        .withColumn("block", F.xxhash64(F.left(text, "head"), F.right(text, "tail")))
    )


def _either_half_matches() -> Column:
    """Return a cheap prefilter for ``a`` and ``b`` in one block: a single edit leaves half of the segment unchanged."""
    min_length = F.least(F.length("a"), F.length("b"))
    prefix_len = ((F.col("head") + min_length - F.col("tail")) / 2).cast("int")
    suffix_len = min_length - prefix_len - 1
    return (F.left("a", prefix_len) == F.left("b", prefix_len)) | (
        F.right("a", suffix_len) == F.right("b", suffix_len)
    )


def _with_edit_type(pairs: DataFrame) -> DataFrame:
    """Add the ``edit`` type of ``a`` relative to ``b`` at their first mismatch; null unless they are one edit apart."""
    mismatch_pos = "int(array_position(zip_with(split(a, ''), split(b, ''), (x, y) -> x <=> y), false))"
    deletion_a, deletion_b = (
        f"overlay({text} PLACING '' FROM {mismatch_pos} FOR 1)" for text in ("a", "b")
    )
    edit_type_sql = f"""
        CASE WHEN a = b OR abs(length(a) - length(b)) > 1 THEN NULL
             WHEN length(a) > length(b) THEN IF({deletion_a} = b, 'extra', NULL)
             WHEN length(a) < length(b) THEN IF(a = {deletion_b}, 'missing', NULL)
             WHEN {deletion_a} = {deletion_b} THEN 'replaced'
             WHEN overlay(a PLACING reverse(substr(a, {mismatch_pos}, 2)) FROM {mismatch_pos}) = b THEN 'swapped'
        END"""
    return pairs.withColumn("edit", F.expr(edit_type_sql))


def _join_on_deletion_hashes(blocks_a: DataFrame, blocks_b: DataFrame) -> DataFrame:
    """Pair texts ``a`` and ``b`` whose hashes match after deleting at most one character between head and tail of each.

    The main join carries only hashes; the texts are joined back for the few matches.
    """
    texts_a = blocks_a.withColumn("a_hash", F.xxhash64("a", "head", "tail"))
    texts_b = blocks_b.withColumn("b_hash", F.xxhash64("b", "head", "tail"))
    return (
        _deletions(texts_a, "a")
        .hint("merge")
        .join(_deletions(texts_b, "b"), "variant")
        .join(texts_a.select("a_hash", "a"), "a_hash")
        .join(texts_b.select("b_hash", "b"), "b_hash")
        .select("a", "b")
    )


def _deletions(texts: DataFrame, side: str) -> DataFrame:
    """Return ``variant`` hashes for each text and each of its single-character deletions between head and tail."""
    # Repartition first: a partition count sized for the input texts is too low for all their deletion variants.
    repartitioned = texts.repartition(get_shuffle_partitions(texts.sparkSession), side)
    return (
        repartitioned.selectExpr(
            f"{side} AS text", f"{side}_hash AS key", "head", "tail"
        )
        .mapInArrow(kernels.hash_deletions, schema(variant=BIGINT, key=BIGINT))
        .toDF("variant", f"{side}_hash")
    )


def _trigrams(text: str) -> str:
    return f"regexp_extract_all({text}, '(?s)(?=(...)).', 1)"


def _sketch_texts(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return one sketch per distinct text, and the maximum number of copies of any text.

    Each row has the text, its lowest id as ``text_id``, its ``copies`` count, LSH ``buckets`` and trigram bitmap.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_keys, bitmap = kernels.sketch_trigrams(
                batch["text"].to_pylist(), BANDS, HASHES_PER_BAND
            )
            buckets = pa.FixedSizeListArray.from_arrays(
                bucket_keys.ravel(), BANDS
            ).cast(pa.list_(pa.int64()))
            yield pa.record_batch(
                [*batch.columns, buckets, *map(pa.array, bitmap.T)],
                [*batch.schema.names, "buckets", *_BITMAP],
            )

    distinct_texts = texts.groupBy("text").agg(
        F.expr("min(id) AS text_id"), F.expr("count(*) AS copies")
    )
    sketch_schema = schema(buckets=ArrayType(BIGINT), **dict.fromkeys(_BITMAP, BIGINT))
    sketches = distinct_texts.mapInArrow(
        sketch_batches, StructType([*distinct_texts.schema, *sketch_schema])
    )
    sketches, metrics = checkpoint_with_metrics(
        sketches, copies=F.expr("zeroifnull(max(copies))")
    )
    return sketches, metrics["copies"]


def _find_candidate_pairs(sketches: DataFrame, bucket_rows: int) -> DataFrame:
    """Return distinct text id pairs ``a`` < ``b`` that share an LSH bucket and pass the bitmap filter."""
    columns = {"id": "text_id", "grams": "length(text) - 2"} | {
        word: word for word in _BITMAP
    }
    # Spark estimates an exploded DataFrame's size from its input; the hint prevents a broadcast based on that estimate.
    sides = [
        sketches.selectExpr(
            "explode(buckets) AS bucket",
            *(f"{sql} AS {side}_{name}" for name, sql in columns.items()),
        ).hint("merge")
        for side in ("a", "b")
    ]
    # Similar sets have a small symmetric difference, which bounds the Hamming distance between their bitmaps.
    hamming_distance = " + ".join(f"bit_count(a_{word} ^ b_{word})" for word in _BITMAP)
    tolerance = (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)
    bitmap_filter = f"{hamming_distance} <= ceil({tolerance}D * (a_grams + b_grams))"
    pairs = tiled_join(
        sides, "bucket", tile_rows=bucket_rows**2, sized_by=[sides[0]] * 2
    )
    return (
        pairs.filter(f"a_id < b_id AND {bitmap_filter}")
        .selectExpr("a_id AS a", "b_id AS b")
        .distinct()
    )


def _expand_to_id_pairs(
    pairs: DataFrame, texts: DataFrame, max_copies: int
) -> DataFrame:
    """Expand text pairs into pairs of their ids. Only heavily duplicated texts cause significant fan-out."""
    for side in ("a", "b"):
        ids = texts.selectExpr(f"text AS text_{side}", f"id AS {side}")
        pairs = tiled_join(
            [pairs, ids], f"text_{side}", sized_by=[ids] * 2, at_most=max_copies**2
        )
    return pairs.filter("text_a != text_b OR a < b").selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b", "similarity"
    )
