"""Streaming jobs for ERP orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.times import crm_instant
from leadflow.operators.conform import drop_opt_outs, union_by_name, with_email_key
from leadflow.operators.joins import lookup_join
from leadflow.operators.orders import order_summary
from leadflow.operators.profile import PERSON_ID_COL, with_territory
from leadflow.schemas import BIGINT, DAY, TEXT, schema
from leadflow.sinks.archive import PeriodArchive
from leadflow.sinks.tables import AppendTable, StoredTable
from leadflow.sources.tables import ParquetTables
from leadflow.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    follow,
    materialize_aggregate,
    await_queries,
)
from leadflow.workspace import checkpoint, run_concurrently, resolve_output_folder

FOLLOW_UP_DAYS = 7
DAILY_METRICS_SCHEMA = schema(
    order_day=DAY, territory=TEXT, totalorders=BIGINT, customers=BIGINT, batch_id=BIGINT
)


def stream_order_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's order count, first and last order dates and latest order ID."""
    orders_df = ParquetTables(spark, data_dir).stream(
        "erp_orders", pace.files_per_batch
    )
    summary_df = order_summary(
        orders_df, last_salesorderid=F.max("salesorderid")
    ).select(
        "customerid",
        "totalorders",
        "firstorderdate",
        "lastorderdate",
        "last_salesorderid",
    )
    return materialize_aggregate(
        summary_df,
        ("customerid",),
        f"{resolve_output_folder(spark, out_dir)}/order_summary",
        pace,
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation reduces hot keys before the shuffle. A micro-batch's timestamp
    is fixed, even on replay, so a row is new if and only if it was first and last seen at that timestamp.
    """
    grouped = stream_df.withColumn("seen_at", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg(F.expr("min(seen_at) = max(seen_at) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def stream_daily_territory_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count orders and distinct customers per day and territory; late orders update past days."""
    tables = ParquetTables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    territories_df = with_territory(
        tables["erp_customers"], tables["erp_lookups"]
    ).select("customerid", "territory")
    metrics_table = StoredTable(
        spark, f"{folder}/daily_territory_orders", DAILY_METRICS_SCHEMA
    )
    metric_cols = ("totalorders", "customers")

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = [
            F.expr(f"zeroifnull(sum({name})) AS {name}") for name in metric_cols
        ]
        existing_df = metrics_table.read()
        # Pre-aggregate per customer so that a high-volume account does not skew the join.
        increments_df = (
            batch_df.groupBy("order_day", "customerid")
            .agg(*sum_exprs)
            .join(territories_df, "customerid", "left")
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .filter(
                existing_df.selectExpr("coalesce(max(batch_id), -1)").scalar()
                < batch_id
            )
        )
        grouped = union_by_name(increments_df, existing_df).groupBy(
            "order_day", "territory"
        )
        metrics_table.publish(
            grouped.agg(*sum_exprs, F.expr("max(batch_id) AS batch_id"))
        )

    orders_df = (
        tables.stream("erp_orders", pace.files_per_batch)
        .filter("orderdate IS NOT NULL")
        .selectExpr("to_date(orderdate) AS order_day", "customerid")
    )
    events_df = union_by_name(
        orders_df.withColumn("totalorders", F.lit(1)),
        deduplicate_stream(orders_df.filter("customerid IS NOT NULL")).withColumn(
            "customers", F.lit(1)
        ),
    )
    await_queries(
        follow(events_df, update_totals, f"{metrics_table.path}_progress", pace)
    )
    return metrics_table.read().drop("batch_id")


def _get_time_bucket(timestamp_col: str) -> Column:
    """Return the ``FOLLOW_UP_DAYS``-day bucket index; a follow-up order is in its contact's bucket or the next."""
    return F.floor(F.unix_date(F.to_date(timestamp_col)) / FOLLOW_UP_DAYS)


def _get_unique_email_owners(emails_df: DataFrame) -> DataFrame:
    """Return each normalized ``email`` that belongs to exactly one person, with that ``personid``."""
    return (
        with_email_key(emails_df, "emailaddress")
        .groupBy("email")
        .agg(
            F.expr(f"min({PERSON_ID_COL}) AS personid"),
            F.expr(f"max({PERSON_ID_COL}) AS last_owner"),
        )
        .filter("personid = last_owner")
        .drop("last_owner")
    )


def _join_follow_up_orders(contacts_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    exploded_contacts_df = contacts_df.withColumn(
        "period", F.expr("explode(array(period, period + 1))")
    )
    return (
        exploded_contacts_df.join(orders_df, ["personid", "period"])
        .filter(
            f"orderdate >= contacted_at AND orderdate < contacted_at + INTERVAL {FOLLOW_UP_DAYS} DAYS"
        )
        .select(
            "seq", "salesorderid", "email", "customerid", "contacted_at", "orderdate"
        )
    )


def stream_orders_after_contact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join each contact update to the orders placed by the same person in the next seven days.

    Either side may be arbitrarily late, so a stream-stream join would keep every order in its
    state. Both feeds are archived as Parquet instead, and each micro-batch is joined with itself and
    with only the archived weeks that could contain a match.
    """
    tables = ParquetTables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    owners_df = StoredTable(spark, f"{folder}/email_owners").publish(
        _get_unique_email_owners(tables["erp_emails"])
    )
    accounts_df = (
        tables["erp_customers"]
        .filter("personid IS NOT NULL")
        .select("customerid", "personid")
    )

    def split_events(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        contact_updates_df = df.filter("contacted_at IS NOT NULL").select(
            "seq", "email", "contacted_at"
        )
        orders_df = df.filter("orderdate IS NOT NULL").select(
            "salesorderid", "customerid", "orderdate"
        )
        return (
            lookup_join(contact_updates_df, owners_df, "email", "inner").withColumn(
                "period", _get_time_bucket("contacted_at")
            ),
            orders_df.join(accounts_df, "customerid").withColumn(
                "period", _get_time_bucket("orderdate")
            ),
        )

    contacts_df = with_email_key(
        drop_opt_outs(tables.stream("crm_contacts", pace.files_per_batch))
    )
    events_df = union_by_name(
        contacts_df.select("seq", "email", crm_instant().alias("contacted_at")),
        tables.stream("erp_orders", pace.files_per_batch),
    )
    split_dfs = split_events(events_df)
    contact_archive = PeriodArchive(
        spark, f"{folder}/contact_archive", split_dfs[0].schema
    )
    order_archive = PeriodArchive(spark, f"{folder}/order_archive", split_dfs[1].schema)
    matches_table = AppendTable(
        spark,
        f"{folder}/orders_after_contact",
        _join_follow_up_orders(*split_dfs).schema,
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_contacts_df, new_orders_df = map(checkpoint, split_events(batch_df))
        contact_periods, order_periods = run_concurrently(
            spark,
            lambda: contact_archive.add(new_contacts_df, batch_id),
            lambda: order_archive.add(new_orders_df, batch_id),
        )
        archived_orders_df = order_archive.read(
            {period + offset for period in contact_periods for offset in (0, 1)},
            batch_id,
        )
        archived_contacts_df = contact_archive.read(
            {period - offset for period in order_periods for offset in (0, 1)}, batch_id
        )
        matched_dfs = [
            _join_follow_up_orders(
                new_contacts_df, union_by_name(new_orders_df, archived_orders_df)
            ),
            _join_follow_up_orders(archived_contacts_df, new_orders_df),
        ]
        matches_table.append(union_by_name(*matched_dfs), batch_id)

    await_queries(
        follow(events_df, join_batch, f"{folder}/orders_after_contact_progress", pace)
    )
    return matches_table.read()
