"""Cluster accounts and predict their service class from daily load shapes."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.dates import (
    CLOCK_HOURS,
    HOURS_PER_DAY,
    is_clock_hour,
    is_weekend,
)
from wattfold.functions.numbers import or_zero
from wattfold.operators.usage import billable_usage
from wattfold.sources.inputs import Source, open_inputs
from wattfold.sources.workspace import materialize


def account_shapes(readings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per account with positive billable usage, with its 24 hourly usage shares in ``shape``."""
    usage = F.col("usage_kwh")
    hourly_usage = (
        billable_usage(readings.where(usage > 0), accounts)
        .groupBy(
            "account_id",
            F.when(is_clock_hour(), F.col("reading_hour")).otherwise(0).alias("hour"),
        )
        .agg(
            F.sum(usage).alias("usage_kwh"),
            F.sum(F.when(is_weekend(), usage)).alias("weekend_kwh"),
            F.sum(F.log(usage)).alias("log_kwh"),
            F.count("*").alias("readings"),
        )
    )
    shares = F.transform(
        F.lit(list(CLOCK_HOURS)),
        lambda hour: or_zero(F.try_element_at("hours", hour)) / usage,
    )
    return (
        hourly_usage.groupBy("account_id")
        .agg(
            F.sum(usage).alias("usage_kwh"),
            F.map_from_entries(F.collect_list(F.struct("hour", usage))).alias("hours"),
            (or_zero(F.sum("weekend_kwh")) / F.sum(usage)).alias("weekend_share"),
            (F.sum("log_kwh") / F.sum("readings")).alias("log_size"),
            (F.sum("readings") / F.max("readings")).alias("running_hours"),
        )
        .withColumn("shape", shares)
        .drop("hours")
    )


def load_shape_clusters(
    spark: SparkSession, source: Source, *, clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster accounts by daily load shape using k-means, regardless of total usage or service class.

    ``distance`` is the squared Euclidean distance from an account's load shape to its cluster centroid.
    """
    inputs = open_inputs(spark, source)
    shapes = account_shapes(
        inputs.meter_readings.where(is_clock_hour()), inputs.accounts
    )
    features_df = materialize(shapes.select("account_id", "usage_kwh", "shape"))
    if features_df.isEmpty():
        clustered_df = features_df.withColumn("cluster_id", F.lit(0))
    else:
        features_df = features_df.withColumn("features", array_to_vector("shape"))
        # The block solver fails when there are fewer distinct shapes than clusters.
        kmeans = KMeans(
            k=clusters, seed=seed, tol=1e-3, solver="row", predictionCol="cluster_id"
        )
        clustered_df = kmeans.fit(features_df).transform(features_df)

    centroid = F.array(*(F.avg(F.col("shape")[i]) for i in range(HOURS_PER_DAY)))
    # Small enough to broadcast: one row per cluster.
    centroids = F.broadcast(
        clustered_df.groupBy("cluster_id").agg(centroid.alias("centre"))
    )
    squared_diffs = F.zip_with(
        "shape", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    distances_df = clustered_df.join(centroids, "cluster_id").withColumn(
        "distance", distance
    )
    return distances_df.select("account_id", "usage_kwh", "cluster_id", "distance")


def service_class_model(
    spark: SparkSession, source: Source, *, seed: int = 0
) -> DataFrame:
    """Predict each account's service class from its load and voltage using a random forest.

    An account with a missing or incorrect class cannot be matched to its tariff. Accounts whose ID ends
    in 0 or 1 are held out as a test set to measure accuracy.
    """
    inputs = open_inputs(spark, source)
    actual_class = F.upper("service_class")
    is_holdout = F.substring("account_id", -1, 1).isin("0", "1")
    split = (
        F.when(actual_class.isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    extra_features = F.array(
        "weekend_share",
        "log_size",
        "running_hours",
        or_zero("voltage_level").cast("double"),
    )
    features_df = materialize(
        account_shapes(inputs.meter_readings, inputs.accounts)
        .join(inputs.accounts, "account_id")
        .select(
            "account_id",
            split.alias("data_split"),
            actual_class.alias("actual_class"),
            array_to_vector(F.concat("shape", extra_features)).alias("features"),
        )
    )
    output_columns = ["account_id", "data_split", "actual_class"]
    train_df = features_df.where(F.col("data_split") == "train")
    if train_df.isEmpty():
        return features_df.select(
            *output_columns, F.lit(None).cast("string").alias("predicted_class")
        )

    indexer = StringIndexer(
        inputCol="actual_class", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    # Disable bootstrapping so trees differ only by feature sampling and do not depend on row order.
    classifier = RandomForestClassifier(
        numTrees=30, maxDepth=6, minInstancesPerNode=2, bootstrap=False, seed=seed
    )
    model = classifier.fit(indexer.transform(train_df))
    predicted_class = F.lit(indexer.labels)[F.col("prediction").cast("int")]
    return model.transform(features_df).select(
        *output_columns, predicted_class.alias("predicted_class")
    )
