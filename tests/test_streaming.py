"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from leadflow.catalog import discover_jobs
from leadflow.sinks.archive import PeriodArchive
from leadflow.sinks.tables import StoredTable
from leadflow.sinks.warehouse import Warehouse
from leadflow.sources.tables import ParquetTables
from leadflow.streaming.contacts import stream_consent_state, stream_crm_ingest
from leadflow.streaming.leads import stream_lead_upsert, stream_unified_leads
from leadflow.streaming.orders import stream_orders_after_contact
from leadflow.streaming.runner import Pace
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    keyed,
    add_row_numbers,
    get_reference_sql,
    write_rows,
    write_tables,
)
from tests.test_crm_source import RESPONSES

FEEDS = {
    "stream_crm_ingest": ["crm_responses"],
    "stream_consent_state": ["crm_contacts"],
    "stream_contact_quality": ["crm_contacts"],
    "stream_unified_leads": ["crm_contacts"],
    "stream_lead_upsert": ["lead_batches"],
    "stream_order_summary": ["erp_orders"],
    "stream_daily_territory_orders": ["erp_orders"],
    "stream_orders_after_contact": ["crm_contacts", "erp_orders"],
}


class StreamingInputFolder:
    """A folder of input tables whose streaming sources (``feeds``) start empty and receive one file at a time."""

    def __init__(self, folder, feeds, tables):
        folder.mkdir()
        self.folder = folder
        self.data = write_tables(folder, tables)
        for feed in feeds:
            (folder / f"{feed}.parquet").unlink()
            (folder / f"{feed}.parquet").mkdir()

    def deliver(self, feed, rows, long_delayed=False):
        feed_dir = self.folder / f"{feed}.parquet"
        file = feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
        write_rows(file, feed, rows)
        if long_delayed:
            os.utime(file, (1, 1))


def delete_last_commit(output_dir):
    """Simulate a crash after a micro-batch writes its output but before it commits."""
    for commits_dir in output_dir.glob("*_progress/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)


def add_unique_emails(tables):
    """Add a unique email per person and assign these to contacts so that contacts join to orders."""
    person_ids = [row["businessentityid"] for row in tables["erp_persons"]]
    tables["erp_emails"] += [
        {"businessentityid": person_id, "emailaddress": f"{person_id}@own.test"}
        for person_id in person_ids
    ]
    for contact, person_id in zip(tables["crm_contacts"], person_ids * 2):
        contact["email"] = f"{person_id}@OWN.test"
    return tables


@pytest.mark.parametrize("name", FEEDS)
def test_stream_matches_reference_sql_after_out_of_order_input_and_crash(
    spark, tmp_path, name
):
    job = discover_jobs()[name]
    tables = add_unique_emails(generate_edge_case_tables(seed=7))
    output_dir = tmp_path / "out"
    source = StreamingInputFolder(tmp_path / "in", FEEDS[name], tables)
    for feed in FEEDS[name]:
        random.Random(feed).shuffle(tables[feed])
        source.deliver(feed, tables[feed][0::3])
        source.deliver(feed, tables[feed][1::3])
    job(spark, source.data, str(output_dir), Pace(files_per_batch=1))
    delete_last_commit(output_dir)
    for feed in FEEDS[name]:
        source.deliver(feed, tables[feed][2::3], long_delayed=True)

    result = job(spark, source.data, str(output_dir)).toArrow()

    assert result.num_rows > 3
    assert_matches_sql(result, source.data, get_reference_sql(job))


def test_unified_leads_stream_bootstraps_from_erp_and_merges_contacts(spark, tmp_path):
    erp_tables = {
        "erp_customers": [{"customerid": 1, "personid": 1}],
        "erp_persons": [{"businessentityid": 1}],
        "erp_emails": [{"businessentityid": 1, "emailaddress": "a"}],
    }
    source = StreamingInputFolder(tmp_path / "in", ["crm_contacts"], erp_tables)
    output_dir = str(tmp_path / "out")
    assert keyed(
        stream_unified_leads(spark, source.data, output_dir), "email", "source"
    ) == {"a": "ERP"}

    source.deliver("crm_contacts", add_row_numbers({"email": "A"}, {"email": "b"}))
    assert keyed(
        stream_unified_leads(spark, source.data, output_dir), "email", "source"
    ) == {"a": "Both", "b": "Salesforce"}


def test_upsert_replay_preserves_lead_ids_and_counts_skipped_rows_once(spark, tmp_path):
    source = StreamingInputFolder(tmp_path / "in", ["lead_batches"], {})
    output_dir = tmp_path / "out"
    source.deliver("lead_batches", add_row_numbers({"email": "a"}, {"email": " "}, {}))
    ids_before = keyed(
        stream_lead_upsert(spark, source.data, str(output_dir)), "email", "leadid"
    )
    delete_last_commit(output_dir)
    source.deliver(
        "lead_batches", [{"seq": 4, "email": "a"}, {"seq": 5, "email": "b"}, {"seq": 6}]
    )
    ids_after = keyed(
        stream_lead_upsert(spark, source.data, str(output_dir)), "email", "leadid"
    )

    assert ids_after["b"] > ids_after["a"] == ids_before["a"]
    skipped_df = StoredTable(
        spark, output_dir / "skipped_records", key=("reason",)
    ).read()
    assert keyed(skipped_df, "reason", "records") == {"no_email": 3}


def test_ingest_quarantines_invalid_input(spark, data_with, tmp_path):
    stream_crm_ingest(spark, data_with(crm_responses=RESPONSES), str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "ingest_quarantine" / "*"))

    assert keyed(quarantine_df, "responseno", "reason") == {
        1: "no_id",
        2: "failed",
        3: "unreadable",
    }


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    source = StreamingInputFolder(tmp_path / "in", ["crm_contacts"], {})
    output_dir = tmp_path / "out"
    write_rows(
        tmp_path / "late.parquet",
        "crm_contacts",
        add_row_numbers({"email": "A", "donotcall": True}),
    )

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_consent_state,
            spark,
            source.data,
            str(output_dir),
            Pace(interval="1 second"),
        )
        try:
            wait_until(lambda: spark.streams.active)
            os.link(
                tmp_path / "late.parquet",
                source.folder / "crm_contacts.parquet" / "late.parquet",
            )
            wait_until(
                (output_dir / "consent_register_progress" / "commits" / "0").exists
            )
        finally:
            for query in spark.streams.active:
                query.stop()

    assert keyed(future.result(), "email", "donotcall") == {"a": True}


def count_rows_read(spark, monkeypatch, target, method_name):
    """Patch a method and return an accumulator that counts the rows read from the DataFrames it returns."""
    original_method = getattr(target, method_name)
    rows_read = spark.sparkContext.accumulator(0)
    count_udf = F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        target, method_name, lambda *args: original_method(*args).filter(count_udf())
    )
    return rows_read


def test_each_response_is_read_once(spark, tmp_path, monkeypatch):
    source = StreamingInputFolder(tmp_path / "in", ["crm_responses"], {})
    for response in RESPONSES:
        source.deliver("crm_responses", [response])
    rows_read = count_rows_read(spark, monkeypatch, ParquetTables, "stream")
    stream_crm_ingest(
        spark, source.data, str(tmp_path / "out"), Pace(files_per_batch=1)
    )

    assert rows_read.value == len(RESPONSES)


def test_each_batch_scans_warehouse_once(spark, tmp_path, monkeypatch):
    source = StreamingInputFolder(
        tmp_path / "in",
        ["lead_batches"],
        {"leads": [{"leadid": n, "email": f"{n}"} for n in range(100)]},
    )
    for n in range(3):
        source.deliver("lead_batches", [{"seq": n, "email": f"{n}"}])
    rows_read = count_rows_read(spark, monkeypatch, Warehouse, "read")
    stream_lead_upsert(
        spark, source.data, str(tmp_path / "out"), Pace(files_per_batch=1)
    )

    assert rows_read.value == 100 * (1 + 3)


def test_batch_reads_only_affected_weekly_archive_partitions(
    spark, tmp_path, monkeypatch
):
    static_tables = {
        "erp_customers": [{"customerid": 1, "personid": 1}],
        "erp_emails": [{"businessentityid": 1, "emailaddress": "a"}],
    }
    source = StreamingInputFolder(
        tmp_path / "in", ["crm_contacts", "erp_orders"], static_tables
    )
    output_dir = str(tmp_path / "out")
    orders = [
        {"salesorderid": n, "customerid": 1, "orderdate": datetime(2024, n, 5)}
        for n in range(1, 13)
    ]
    source.deliver("erp_orders", orders)
    stream_orders_after_contact(spark, source.data, output_dir)

    original_read = PeriodArchive.read
    archive_dfs = []
    monkeypatch.setattr(
        PeriodArchive,
        "read",
        lambda *args: archive_dfs.append(original_read(*args)) or archive_dfs[-1],
    )
    timestamps = [f"2024-{month}-01T00:00:00.000+0000" for month in ("01", "12")]
    source.deliver(
        "crm_contacts",
        add_row_numbers(*({"email": "a", "lastmodifieddate": ts} for ts in timestamps)),
    )

    assert keyed(
        stream_orders_after_contact(spark, source.data, output_dir),
        "seq",
        "salesorderid",
    ) == {1: 1, 2: 12}
    assert sum(len(df.inputFiles()) for df in archive_dfs) == 2
