"""Order history per customer. Orders are aggregated before joining to avoid skew from high-volume accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.times import days_until, timestamp_literal


def order_summary(orders: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the first and last order date, order count and any extra ``aggregates`` per customer id."""
    return (
        orders.filter("customerid IS NOT NULL")
        .groupBy("customerid")
        .agg(
            F.expr("min(orderdate) AS firstorderdate"),
            F.expr("max(orderdate) AS lastorderdate"),
            F.expr("count(*) AS totalorders"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )


def with_order_summary(
    customers: DataFrame, orders: DataFrame, **aggregates: Column
) -> DataFrame:
    """Join the order summary to one row per customer. Customers without orders get null dates and a count of 0."""
    return customers.join(
        order_summary(orders, **aggregates), "customerid", "left"
    ).fillna(0, "totalorders")


def compute_order_metrics(
    customers: DataFrame, orders: DataFrame, cutoff: date, **aggregates: Column
) -> DataFrame:
    """Compute ``frequency``, ``recency_days`` and ``tenure_days`` for customers who ordered before ``cutoff``."""
    summary = order_summary(
        orders.filter(F.col("orderdate") < timestamp_literal(cutoff)), **aggregates
    )
    return summary.join(customers, "customerid", "left_semi").select(
        "customerid",
        F.col("totalorders").alias("frequency"),
        days_until(cutoff, "lastorderdate").alias("recency_days"),
        days_until(cutoff, "firstorderdate").alias("tenure_days"),
        *aggregates,
    )
