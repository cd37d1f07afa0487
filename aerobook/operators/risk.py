"""No-show risk: a logistic model of the chance that a reserved passenger never checks in.

Labels come from the batch check-in: a reservation is a no-show when none of
its passenger's seats on the flight was checked in. The model learns on
flights departing before a cut-off day. A passenger's record counts only days
before the flight's own, so no reservation sees its own or a later outcome. How a
booking was sold (channel, fare, flights missed before it) is known when it is made.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerobook.sources.sinks import materialize

FEATURES = ["party_size", "departure_hour", "weekday", "booking_hour", "past_no_show_rate", "past_trips", "missed_before", "missed_unknown"]
CATEGORIES = ["requested_class", "sales_channel", "fare_type"]
SALES = "booking_seq bigint, sales_channel string, fare_type string, earlier_no_shows int"
PRIOR_TRIPS = 2.0


def reservation_features(reservations: DataFrame, checked: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """One row per reservation with the no-show label and what was known before its day of departure.

    ``sales`` has at most one row per booking; bookings without one, and null
    fields, count as ``unknown``.
    """
    if sales is None:
        sales = reservations.sparkSession.createDataFrame([], SALES)
    sold = sales.select(
        "booking_seq", *[F.lower(c).alias(c) for c in CATEGORIES[1:]], F.col("earlier_no_shows").cast("double").alias("missed_before")
    )
    pair_in = checked.groupBy("passenger_id", "flight_id").agg(F.max("checked_in").alias("checked_in"))
    booking_hour = F.split("booking_time", ":").getItem(0).cast("int")
    rows = reservations.join(pair_in, ["passenger_id", "flight_id"], "left").select(
        "booking_seq", "passenger_id", "flight_id", "departure", "requested_class",
        F.to_date("departure").alias("day"),
        (F.col("npass") + 1).cast("double").alias("party_size"),
        F.hour("departure").cast("double").alias("departure_hour"),
        F.dayofweek("departure").cast("double").alias("weekday"),
        F.when(booking_hour <= 23, booking_hour).otherwise(F.lit(-1)).cast("double").alias("booking_hour"),
        (1 - F.coalesce("checked_in", F.lit(0))).cast("double").alias("label"),
    )
    # One row per passenger and day before the window, so a frequent traveller stays small.
    earlier = Window.partitionBy("passenger_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    record = rows.groupBy("passenger_id", "day").agg(F.sum("label").alias("missed"), F.count("*").alias("trips")).select(
        "passenger_id", "day",
        F.coalesce(F.sum("missed").over(earlier), F.lit(0.0)).alias("past_missed"),
        F.coalesce(F.sum("trips").over(earlier), F.lit(0)).cast("double").alias("past_trips"),
    )
    known = rows.join(record, ["passenger_id", "day"]).join(sold, "booking_seq", "left")
    missing = F.col("missed_before").isNull().cast("double").alias("missed_unknown")
    return known.select("*", missing).fillna("unknown", CATEGORIES[1:]).fillna(0.0, ["missed_before"])


def no_show_risk_model(
    reservations: DataFrame, checked: DataFrame, sales: DataFrame | None = None, train_share: float = 0.75
) -> DataFrame:
    """Every reservation with its no_show_probability, the observed no_show, and whether it was held out.

    The model learns on the first ``train_share`` of departure days; the rows of
    later days are held out.
    """
    # Stored before the cut-off day and the base rate are taken from it, so that its joins run once.
    data = materialize(reservation_features(reservations, checked, sales))
    days = materialize(data.select("day").distinct().agg(F.percentile_approx("day", train_share).alias("cut")))
    data = data.crossJoin(F.broadcast(days)).withColumn("held_out", F.col("day") >= F.col("cut"))
    base_rate = materialize(data.filter("not held_out").agg(F.coalesce(F.avg("label"), F.lit(0.5)).alias("base")))
    rate = (F.col("past_missed") + PRIOR_TRIPS * F.col("base")) / (F.col("past_trips") + PRIOR_TRIPS)
    data = data.crossJoin(F.broadcast(base_rate)).withColumn("past_no_show_rate", rate)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_ix" for c in CATEGORIES], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES], outputCols=[f"{c}_vec" for c in CATEGORIES]),
            VectorAssembler(inputCols=FEATURES + [f"{c}_vec" for c in CATEGORIES], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01, standardization=True),
        ]
    )
    return pipeline.fit(data.filter("not held_out")).transform(data).select(
        "booking_seq", "passenger_id", "flight_id", "departure",
        vector_to_array("probability").getItem(1).alias("no_show_probability"),
        F.col("label").cast("int").alias("no_show"), "held_out",
    )


def held_out_auc(scores: DataFrame) -> float:
    """Area under the ROC curve over the held-out reservations; 0.5 is chance."""
    rated = scores.filter("held_out").select("no_show_probability", F.col("no_show").cast("double").alias("no_show"))
    return BinaryClassificationEvaluator(rawPredictionCol="no_show_probability", labelCol="no_show").evaluate(rated)
