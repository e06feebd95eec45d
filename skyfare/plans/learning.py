"""Learned models over the observation history, trained and applied with Spark ML.

Features are built with Spark expressions from the cleaned rows (each fact
row is one cleaned row, so segment details are at hand), and models are
gradient-boosted trees or k-means from ``pyspark.ml``; training is spread
over the cluster and the fitted models are saved to the shared folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions import duration_minutes, itinerary_sk, split_packed
from skyfare.schema import DRIVING_COLUMN, ITINERARY_KEY, ROUTE
from skyfare.workspace import stored

NUMERIC_FEATURES = [
    "days_ahead",
    "distance",
    "duration_minutes",
    "segments",
    "elapsed_days",
    "seats",
    "non_stop",
    "basic_economy",
    "refundable",
    "flight_weekday",
    "search_weekday",
    "route_mean_fare",
    "route_mean_fare_per_mile",
]


def observation_features(cleaned: DataFrame) -> DataFrame:
    """Fare observations with model inputs; NULL inputs become -1, a value trees can split on."""
    def flag(c: str):
        return F.coalesce(F.col(c).cast("double"), F.lit(-1.0))

    rows = cleaned.filter(F.col("totalFare").isNotNull()).select(
        itinerary_sk().alias("itinerary_sk"),
        F.xxhash64(*cleaned.columns).alias("row_id"),
        *ITINERARY_KEY,
        "searchDate",
        "totalFare",
        F.datediff("flightDate", "searchDate").cast("double").alias("days_ahead"),
        F.coalesce(F.col("totalTravelDistance").cast("double"), F.lit(-1.0)).alias("distance"),
        F.coalesce(duration_minutes("travelDuration").cast("double"), F.lit(-1.0)).alias("duration_minutes"),
        F.coalesce(F.array_size(split_packed(DRIVING_COLUMN)).cast("double"), F.lit(-1.0)).alias("segments"),
        flag("elapsedDays").alias("elapsed_days"),
        flag("seatsRemaining").alias("seats"),
        flag("isNonStop").alias("non_stop"),
        flag("isBasicEconomy").alias("basic_economy"),
        flag("isRefundable").alias("refundable"),
        F.weekday("flightDate").cast("double").alias("flight_weekday"),
        F.weekday("searchDate").cast("double").alias("search_weekday"),
        F.coalesce(F.get(split_packed("segmentsAirlineCode"), F.lit(0)), F.lit("")).alias("carrier"),
    )
    return rows


def split_by_recency(rows: DataFrame, observed: DataFrame, days: int = 14) -> tuple[DataFrame, DataFrame]:
    """Training rows and test rows: test rows were searched in the last ``days`` days before the newest of ``observed``."""
    newest = observed.agg(F.max("searchDate")).first()[0]
    cutoff = F.date_sub(F.lit(newest), days)
    return rows.filter(F.col("searchDate") <= cutoff), rows.filter(F.col("searchDate") > cutoff)


def with_route_levels(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Attach the training mean fare and fare per mile of each row's route (overall means for new routes).

    Levels come from training rows only, so test fares never leak into their own features.
    """
    per_mile = F.when(F.col("distance") > 0, F.col("totalFare") / F.col("distance"))
    levels = train.groupBy(*ROUTE).agg(
        F.avg("totalFare").alias("route_mean_fare"), F.avg(per_mile).alias("route_mean_fare_per_mile")
    )
    overall = train.agg(F.avg("totalFare").alias("g"), F.avg(per_mile).alias("gm")).first()
    joined = rows.join(levels, ROUTE, "left")
    return joined.withColumn("route_mean_fare", F.coalesce("route_mean_fare", F.lit(overall["g"]))).withColumn(
        "route_mean_fare_per_mile", F.coalesce("route_mean_fare_per_mile", F.lit(overall["gm"] or 0.0))
    )


def _assembler(extra: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=NUMERIC_FEATURES + extra, outputCol="features", handleInvalid="keep")


def fare_prediction_model(cleaned: DataFrame, model_path: str) -> DataFrame:
    """Train a fare regressor on older observations, save it, and predict the last two weeks."""
    rows = observation_features(cleaned)
    train, test = split_by_recency(rows, rows)
    train = with_route_levels(train, train)
    test = with_route_levels(train, test)
    carrier = StringIndexer(inputCol="carrier", outputCol="carrier_index", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="totalFare", maxIter=60, maxDepth=6, seed=7)
    model = Pipeline(stages=[carrier, _assembler(["carrier_index"]), gbt]).fit(train)
    model.write().overwrite().save(model_path)
    scored = model.transform(test)
    predicted = F.col("prediction")
    return scored.select("itinerary_sk", "searchDate", "totalFare", predicted.alias("predicted_fare"))


def next_fare_labels(rows: DataFrame) -> DataFrame:
    """Label each observation 1 when the next one of its itinerary (by day, then fare) is cheaper, else 0.

    Within a day fares are ascending, so only the day's last row (a row with
    its highest fare) can be followed by a cheaper one: the next day's lowest.
    The day's figures, including which row comes last, come from a partial
    aggregation to one row per key and day, and only those rows are
    windowed; a hot itinerary never lands in one task. Rows without a next
    observation are dropped. The fares of earlier days come along: their
    mean, their highest, the previous day's lowest, and their number.
    """
    days = rows.groupBy(*ITINERARY_KEY, "searchDate").agg(
        F.min("totalFare").alias("day_min"),
        F.max("totalFare").alias("day_max"),
        F.max(F.struct("totalFare", "seats", "row_id")).alias("__top"),
    )
    w = Window.partitionBy(*ITINERARY_KEY).orderBy("searchDate")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumns({
        "next_day_min": F.lead("day_min", 1).over(w),
        "past_mean": F.avg((F.col("day_min") + F.col("day_max")) / 2).over(earlier),
        "past_max": F.max("day_max").over(earlier),
        "previous_day_min": F.lag("day_min", 1).over(w),
        "days_seen": F.count(F.lit(1)).over(earlier).cast("double"),
    })
    last = (
        (F.col("__top.totalFare") == F.col("totalFare"))
        & (F.col("__top.seats") == F.col("seats"))
        & (F.col("__top.row_id") == F.col("row_id"))
    )
    ranked = rows.join(days, [*ITINERARY_KEY, "searchDate"]).withColumn("__last", last)
    labelled = ranked.withColumn(
        "label",
        F.when(~F.col("__last"), F.lit(0)).when(F.col("next_day_min").isNotNull(), (F.col("next_day_min") < F.col("totalFare")).cast("int")),
    )
    return labelled.filter(F.col("label").isNotNull()).drop("__last", "__top")


def price_drop_classifier(cleaned: DataFrame, model_path: str) -> DataFrame:
    """Train a next-fare-drop classifier on older observations, save it, and score the last two weeks."""
    rows = stored(observation_features(cleaned), "observations")
    # Rows of a day come in order of fare, so its lowest fare is never later than the row itself; its highest is.
    labelled = next_fare_labels(rows).withColumn("fare_vs_day_min", F.col("totalFare") - F.col("day_min"))
    for past in ("past_mean", "past_max", "previous_day_min"):
        labelled = labelled.withColumn(f"fare_vs_{past}", F.coalesce(F.col("totalFare") / F.col(past), F.lit(1.0)))
    train, test = split_by_recency(stored(labelled, "labelled-observations"), rows)
    train = with_route_levels(train, train)
    test = with_route_levels(train, test)
    extra = ["fare_vs_day_min", "fare_vs_past_mean", "fare_vs_past_max", "fare_vs_previous_day_min", "days_seen", "totalFare"]
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, seed=7)
    model = Pipeline(stages=[_assembler(extra), gbt]).fit(train)
    model.write().overwrite().save(model_path)
    scored = model.transform(test)
    return scored.select(
        "itinerary_sk",
        "searchDate",
        "totalFare",
        F.col("label").cast("int"),
        vector_to_array("probability")[1].alias("drop_probability"),
    )


def route_fare_clusters(cleaned: DataFrame, model_path: str, k: int = 5) -> DataFrame:
    """Group routes by fare level, distance and stop pattern with k-means on standardised route figures."""
    segments = F.array_size(split_packed(DRIVING_COLUMN))
    routes = cleaned.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("totalFare").alias("avg_fare"),
        F.avg("totalTravelDistance").alias("avg_distance"),
        F.avg(F.col("isNonStop").cast("double")).alias("non_stop_share"),
        F.avg(segments - 1).alias("avg_stops"),
    ).na.fill(0.0, ["avg_fare", "avg_distance", "non_stop_share", "avg_stops"])
    features = ["avg_fare", "avg_distance", "non_stop_share", "avg_stops"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=7),
        ]
    )
    routes = stored(routes, "route-figures")  # training reads them many times
    model = pipeline.fit(routes)
    model.write().overwrite().save(model_path)
    return model.transform(routes).select(*ROUTE, F.col("cluster").cast("int"), "observations", *features)
