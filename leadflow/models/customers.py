"""Customer behaviour models: repeat-order propensity and segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.times import days_until, timestamp_literal
from leadflow.models.logistic import fit_logistic_regression
from leadflow.operators.orders import compute_order_metrics
from leadflow.rules import RUN_TIME
from leadflow.sources.tables import ParquetTables, Tables
from leadflow.workspace import checkpoint_with_metrics

TODAY = RUN_TIME.date()
HORIZON_MONTHS = 6
# Lookback windows, in days, for the recent order count features.
RECENT_DAYS = (90, 180, 365)
BEHAVIOUR_FEATURES = ("frequency", "recency_days", "tenure_days")

_MAX_RESEEDS = 10


def _shift_months(first_of_month: date, months: int) -> date:
    year, month = divmod(
        first_of_month.year * 12 + first_of_month.month - 1 + months, 12
    )
    return first_of_month.replace(year=year, month=month + 1)


def _build_features_and_label(tables: Tables, cutoff: date) -> DataFrame:
    """Return each customer's order features before ``cutoff`` and an ``ordered_again`` label for the horizon."""
    orders_df = tables["erp_orders"]
    recent_counts = {
        f"last_{days}_days": F.count_if(days_until(cutoff, "orderdate") <= days)
        for days in RECENT_DAYS
    }
    order_date = F.col("orderdate")
    in_horizon = (order_date >= timestamp_literal(cutoff)) & (
        order_date < timestamp_literal(_shift_months(cutoff, HORIZON_MONTHS))
    )
    labels_df = (
        orders_df.filter(in_horizon)
        .selectExpr("customerid", "true AS ordered_again")
        .distinct()
    )
    features_df = compute_order_metrics(
        tables["erp_customers"], orders_df, cutoff, **recent_counts
    )
    return features_df.join(labels_df, "customerid", "left").fillna(
        False, "ordered_again"
    )


def repeat_order_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = _shift_months(TODAY, -HORIZON_MONTHS),
) -> DataFrame:
    """Score each customer's propensity to order in the six months from ``cutoff``, the first day of a month.

    Training labels come from the preceding six months, so no data on or after the cutoff leaks into predictions.
    """
    tables = ParquetTables(spark, data_dir)
    feature_cols = [*BEHAVIOUR_FEATURES, *(f"last_{days}_days" for days in RECENT_DAYS)]
    # Bin log values in steps of 0.25: precise enough for ranking, with low enough cardinality to aggregate.
    features = [F.expr(f"floor(4 * log1p({name})) / 4") for name in feature_cols]
    train_df = _build_features_and_label(tables, _shift_months(cutoff, -HORIZON_MONTHS))
    propensity = fit_logistic_regression(
        train_df, features, "ordered_again", F.expr("1 / (1 + recency_days / 180)")
    )
    scored_df = _build_features_and_label(tables, cutoff).withColumn(
        "propensity", propensity
    )
    return scored_df.selectExpr(
        "customerid",
        "frequency AS past_orders",
        "recency_days",
        "ordered_again",
        "propensity",
    )


def _fit_clusters(points_df: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying when clusters are empty and there are enough distinct points to fill them.

    The default initialisation samples rows and can miss rare points among many duplicates, so retries
    use deduplicated points weighted by count.
    """
    kmeans = KMeans(k=k, seed=0, maxIter=50, tol=0.02)
    model = kmeans.fit(points_df)
    if _count_non_empty_clusters(model) == k:
        return model
    distinct_df, metrics = checkpoint_with_metrics(
        points_df.groupBy("features").count(), points=F.count("*")
    )
    for seed in range(_MAX_RESEEDS):
        if _count_non_empty_clusters(model) == min(k, metrics["points"]):
            break
        model = kmeans.setParams(initMode="random", weightCol="count", seed=seed).fit(
            distinct_df
        )
    return model


def _count_non_empty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)


def customer_segments(
    spark: SparkSession, data_dir: str, today: date = TODAY, num_segments: int = 5
) -> DataFrame:
    """Cluster customers by k-means on log-transformed, standardised frequency, recency and tenure.

    Segments are numbered from 1 in ascending order of frequency.
    """
    tables = ParquetTables(spark, data_dir)
    log_features = {name: F.log1p(name) for name in BEHAVIOUR_FEATURES}
    customers_df, metrics = checkpoint_with_metrics(
        compute_order_metrics(tables["erp_customers"], tables["erp_orders"], today),
        customers=F.count("*"),
        **{f"{name}_mean": F.avg(value) for name, value in log_features.items()},
        **{
            f"{name}_spread": F.stddev_pop(value)
            for name, value in log_features.items()
        },
    )
    if not metrics["customers"]:
        return customers_df.withColumn("segment", F.lit(1))

    scaled_features = [
        (value - metrics[f"{name}_mean"]) / (metrics[f"{name}_spread"] or 1.0)
        for name, value in log_features.items()
    ]
    points_df = customers_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = _fit_clusters(points_df, num_segments)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    return model.transform(points_df).select(
        *customers_df.columns, F.get(F.lit(segment_ids), "prediction").alias("segment")
    )
