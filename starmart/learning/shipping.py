"""Predict an order line's shipping lead time from features known at order time."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal
from starmart.mart import SalesMart
from starmart.runtime import materialize

_MAX_LEAD_DAYS = 365
_BANDS_PER_DOUBLING = 4
_ATTRIBUTES = ("region_id", "kit_type")
_FACTORS = (*_ATTRIBUTES, "order_month", "quantity_band")

# Feature hashing bounds model size at any cardinality. With two hashes per value, one collision cannot merge values.
_HASH_BUCKETS = 512
_HASHES_PER_VALUE = 2


def predict_lead_days(mart: SalesMart, holdout_start: date) -> DataFrame:
    """Train on lines ordered before `holdout_start` and predict lead times for those ordered on or after it.

    Only lines with a plausible ship date are included, so each prediction has an actual `lead_days`.
    """
    shipped = (
        mart.sales()
        .withColumn("lead_days", F.datediff("ship_date", "order_date"))
        .where(F.col("lead_days").between(0, _MAX_LEAD_DAYS))
        .withColumn("order_month", F.month("order_date"))
        .withColumn(
            "quantity_band",
            F.floor(F.log2(F.greatest("quantity", F.lit(1))) * _BANDS_PER_DOUBLING),
        )
    )
    is_training = F.col("order_date") < date_literal(holdout_start)
    model = _fit_lead_time_model(
        mart.facts_among(shipped.where(is_training), *_ATTRIBUTES)
    )
    holdout = _with_terms(mart.facts_among(shipped.where(~is_training), *_ATTRIBUTES))
    predictions = (
        model.transform(holdout)
        if model
        else holdout.withColumn("prediction", F.lit(0.0))
    )
    return predictions.select(
        "order_number",
        "order_date",
        "product_id",
        "customer_state_id",
        "lead_days",
        F.greatest("prediction", F.lit(0.0)).alias("predicted_days"),
    )


def _fit_lead_time_model(shipped: DataFrame) -> PipelineModel | None:
    """Fit a linear model to the weighted median lead time of each factor combination, without sampling.

    Order dates are weighted equally, so one misdated batch cannot dominate a month's median.
    """
    histogram = shipped.groupBy(*_FACTORS, "order_date", "lead_days").count()
    weight = F.col("count") / F.sum("count").over(
        Window.partitionBy(*_FACTORS, "order_date")
    )
    window = Window.partitionBy(*_FACTORS)
    is_upper_half = 2 * F.sum("weight").over(window.orderBy("lead_days")) >= F.sum(
        "weight"
    ).over(window)
    medians = materialize(
        histogram.withColumn("weight", weight)
        .withColumn("upper_half", F.when(is_upper_half, F.col("lead_days")))
        .groupBy(*_FACTORS)
        .agg(F.min("upper_half").alias("label"), F.sum("count").alias("lines"))
    )
    if medians.isEmpty():
        return None
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS),
        LinearRegression(weightCol="lines", regParam=1e-3, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(_with_terms(medians))


def _with_terms(df: DataFrame) -> DataFrame:
    terms = (
        F.concat_ws("=", F.lit(f"{factor}/{salt}"), F.col(factor).cast("string"))
        for factor in _FACTORS
        for salt in range(_HASHES_PER_VALUE)
    )
    return df.withColumn("terms", F.array(*terms))
