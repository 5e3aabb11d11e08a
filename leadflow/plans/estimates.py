"""Approximate aggregations that use mergeable sketches to avoid shuffling every value."""

from itertools import combinations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import match_key, phone_key
from leadflow.operators.conform import drop_opt_outs, union_by_name, with_email_key
from leadflow.operators.tallies import cumulative_histogram, roll_up
from leadflow.sinks.tables import StoredTable
from leadflow.sources.tables import ParquetTables
from leadflow.workspace import resolve_output_folder

# Log2 of the sketch sizes: at most 16 KB (HLL) and 256 KB (Theta), each with a standard error of 0.8%.
HLL_PRECISION, THETA_PRECISION = 14, 14
EMAIL_COLUMNS = {
    "crm_contacts": "email",
    "erp_emails": "emailaddress",
    "leads": "email",
}
PERCENTILES = (50, 90, 99)
# These top-k limits keep the error of each count below 0.05% of the total number of values.
TRACKED_VALUES, REPORTED_VALUES = 10_000, 5_000
MIN_RELIABLE_SHARE = 0.001
MERGE_GROUPS = 64


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    """Group by bucketed partition id and ``keys`` so that sketches merge in two stages instead of in one task."""
    return df.groupBy(
        (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"), *keys
    )


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct contactable emails per state, per country and overall."""
    levels = {"mailingcountry": "country", "mailingstate": "state"}
    per_state = (
        with_email_key(drop_opt_outs(ParquetTables(spark, data_dir)["crm_contacts"]))
        .groupBy(*levels)
        .agg(
            F.expr("count(*) AS n"),
            F.hll_sketch_agg("email", HLL_PRECISION).alias("sketch"),
        )
    )
    return roll_up(
        per_state,
        levels,
        [
            F.expr("zeroifnull(sum(n)) AS contact_rows"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(sketch, true)) AS emails_estimate"
            ),
        ],
    )


def approx_source_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a Theta sketch of each table's emails, and estimate the pairwise overlap between tables."""
    tables = ParquetTables(spark, data_dir)
    sketches = union_by_name(
        *(
            _group_for_partial_merge(tables[name])
            .agg(F.theta_sketch_agg(match_key(column), THETA_PRECISION).alias("sketch"))
            .agg(
                F.lit(name).alias("tablename"),
                F.theta_union_agg("sketch", THETA_PRECISION).alias("sketch"),
            )
            for name, column in EMAIL_COLUMNS.items()
        )
    )
    stored_sketches = StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/email_sketches"
    ).publish(sketches)
    pair_estimates = (
        F.struct(
            F.lit(a).alias("table_a"),
            F.lit(b).alias("table_b"),
            F.theta_sketch_estimate(a).alias("a_estimate"),
            F.theta_sketch_estimate(b).alias("b_estimate"),
            F.theta_sketch_estimate(F.theta_union(a, b, THETA_PRECISION)).alias(
                "union_estimate"
            ),
            F.theta_sketch_estimate(F.theta_intersection(a, b)).alias(
                "common_estimate"
            ),
        )
        for a, b in combinations(sorted(EMAIL_COLUMNS), 2)
    )
    pivoted = (
        stored_sketches.groupBy()
        .pivot("tablename", list(EMAIL_COLUMNS))
        .agg(F.first("sketch"))
    )
    return pivoted.select(F.inline(F.array(*pair_estimates)))


def approx_placeholder_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find heavy hitters: values whose estimated share of all emails or all phones is at least ``min_share``."""
    if min_share < MIN_RELIABLE_SHARE:
        raise ValueError(
            f"The summaries cannot find every value below a share of {MIN_RELIABLE_SHARE}."
        )
    tables = ParquetTables(spark, data_dir)
    values = union_by_name(
        tables["crm_contacts"].select(
            match_key("email").alias("email"), phone_key("phone").alias("phone")
        ),
        tables["erp_emails"].select(match_key("emailaddress").alias("email")),
        tables["erp_phones"].select(phone_key("phonenumber").alias("phone")),
    )
    partial_top_k = _group_for_partial_merge(
        values.unpivot([], None, "kind", "value").filter("value IS NOT NULL"), "kind"
    ).agg(
        F.expr(f"approx_top_k(value, {REPORTED_VALUES}, {TRACKED_VALUES}) AS frequent"),
        F.expr("count(*) AS total"),
    )
    # Append each group's total under a null sentinel value so it is summed along with the top-k counts.
    counts_expr = "inline(array_append(frequent, struct(string(NULL) AS item, total AS count))) AS (value, n)"
    return (
        partial_top_k.selectExpr("kind", counts_expr)
        .groupBy("kind", "value")
        .agg(F.expr("sum(n) AS rows_estimate"))
        .withColumn(
            "total_values",
            F.expr(
                "max(IF(value IS NULL, rows_estimate, NULL)) OVER (PARTITION BY kind)"
            ),
        )
        .filter(f"value IS NOT NULL AND rows_estimate >= total_values * {min_share}")
    )


def approx_order_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-territory percentiles of the gap in days between a customer's consecutive order dates."""
    tables = ParquetTables(spark, data_dir)
    # Each customer's window partition has at most one row per calendar day, regardless of order volume.
    gaps = (
        tables["erp_orders"]
        .filter("orderdate IS NOT NULL")
        .selectExpr("customerid", "to_date(orderdate) AS day")
        .distinct()
        .join(tables["erp_customers"], "customerid")
        .selectExpr(
            "territoryid",
            "datediff(day, lag(day) OVER (PARTITION BY customerid ORDER BY day)) AS gap",
        )
        .filter("gap IS NOT NULL")
    )
    # Gaps are whole days, so an exact histogram is as compact as a sketch.
    return (
        cumulative_histogram(gaps, "territoryid", "gap")
        .withColumn("percentile", F.explode(F.lit(list(PERCENTILES))))
        .filter("100 * up_to_here >= percentile * total")
        .groupBy("territoryid", "percentile", F.col("total").alias("gaps"))
        .agg(F.expr("min(gap) AS gap_days"))
    )
