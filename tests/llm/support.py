"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from leadflow.llm.corpus import TABLES

# Column names that collide with the columns the operators create.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "score",
    "spans",
    "quality",
    "label",
    "confirmed",
    "shard",
    "start",
    "whole",
    "keeper",
)
_SYLLABLES = ("ka", "lo", "mi", "ré", "su", "ten", "vor", "an", "ß", "ul")


def generate_text(seed, n_words):
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(("the", "of", "and", "to", "with"))
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + rng.choice(
            [""] * 10 + [",", "."]
        )

    return " ".join(generate_word() for _ in range(n_words))


def make_edge_case_rows():
    """Return rows covering null and duplicate IDs, duplicate rows, and null, empty, blank, Unicode and long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, generate_text(5, 60)),
        (5, generate_text(5, 60)),
        (5, generate_text(6, 70)),
        (None, generate_text(7, 80)),
        (None, None),
        (-8, "日本語　   😀 İ\x00 é  \n\n x's <|endoftext|> . ,"),
        (2**62, generate_text(9, 30_000)),
        (10, "x" * 20_000),
    ]


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame of (``doc_id``, ``text``) rows, with extra columns that must not affect the results."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": texts(*(text for _, text in rows)),
        }
    )
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )


def texts(*values):
    return pa.array(values, pa.string())


def write_corpus(folder, **tables):
    """Write tuples as Parquet corpus tables in ``folder``; missing columns are null and missing tables are empty."""
    for name, schema in TABLES.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_table_rows(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(Path(data_dir) / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
