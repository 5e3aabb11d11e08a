from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from leadflow.llm import jobs, jobs_sql
from leadflow.llm.__main__ import JOBS, main
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    write_corpus,
)
from tests.llm.test_tokens import coders
from tests.support import to_row_multiset


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.deduplicated_archives, jobs_sql.DEDUPLICATED_ARCHIVES),
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES),
    ],
    ids=["archives", "passages"],
)
def test_job_matches_reference_sql(spark, small_data, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(small_data) / name}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    result = job(spark, small_data).toArrow()
    assert result.column_names == expected.column_names and to_row_multiset(
        result
    ) == to_row_multiset(expected)


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job", [jobs.packed_pieces, jobs.deduplicated_archives, jobs.duplicate_classes]
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, small_data, job):
    result_df = job(spark, small_data)
    expected = to_row_multiset(result_df.toArrow())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert to_row_multiset(result_df.toArrow()) == expected


def test_cli_writes_archives_and_report(spark, small_data, tmp_path):
    main(["deduplicated_archives", "--data", small_data, "--out", str(tmp_path)], spark)

    assert list(tmp_path.glob("archives/*.warc.gz"))
    assert spark.read.parquet(str(tmp_path / "report")).count() == len(
        read_table_rows(small_data, "pages", "page_id")
    )


def test_packed_sequences_reflect_all_pipeline_stages(spark, tmp_path):
    # The email address and benchmark item are synthetic.
    item = generate_text(900, 30)
    high_quality = {100 + n: generate_text(100 + n, 150 + 5 * n) for n in range(40)}
    low_quality = {
        200 + n: generate_text(200 + n, 100 + 9 * n).upper().replace(" ", "!! ")
        for n in range(20)
    }
    pii_template = f"{generate_text(302, 150)} {{}} {generate_text(303, 150)}"
    stage_cases = {
        300: high_quality[100] + " more",
        301: f"{generate_text(301, 200)} {item}",
        302: pii_template.format("ann@example.org"),
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            *(high_quality | low_quality | stage_cases).items(),
            *make_edge_case_rows(),
        ],
        labels=[
            (doc_id, int(doc_id in high_quality))
            for doc_id in high_quality | low_quality
        ],
        benchmark=[(1, item)],
    )

    pieces = defaultdict(list)
    for sequence in corpus_pipeline.run(spark, data_dir).collect():
        assert sequence.doc_ids == [piece.doc_id for piece in sequence.pieces]
        for piece in sequence.pieces:
            pieces[piece.doc_id].append(
                (piece.start, sequence.input_ids[piece.offset :][: piece.length])
            )
    tokens_by_doc = {
        doc_id: [token for _, chunk in sorted(pieces[doc_id]) for token in chunk]
        for doc_id in pieces
        if doc_id in range(100, 400)
    }

    assert {
        doc_id: coders()[0].decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == high_quality | {302: pii_template.format("[EMAIL]")}
