"""Product models: seasonality clustering and category prediction."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import normalize_label
from starmart.mart import SalesMart
from starmart.operators.lookup import lookup
from starmart.runtime import materialize

_QUARTER_SHARE_COLUMNS = {f"q{quarter}_share": quarter for quarter in range(1, 5)}
_SMOOTHING = 0.1


def cluster_by_seasonality(
    mart: SalesMart, num_clusters: int = 5, min_facts: int = 10, seed: int = 0
) -> DataFrame:
    """Cluster products with at least `min_facts` facts by their share of facts per quarter, using k-means."""
    shares = (
        (F.count_if(F.quarter("order_date") == q) / F.count("*")).alias(name)
        for name, q in _QUARTER_SHARE_COLUMNS.items()
    )
    totals = mart.product_totals([], [F.count("*").alias("fact_count"), *shares])
    products = materialize(totals.where(F.col("fact_count") >= min_facts))
    if len(products.select(*_QUARTER_SHARE_COLUMNS).distinct().take(2)) < 2:
        return products.withColumn("segment", F.lit(0))

    features = products.withColumn(
        "features", array_to_vector(F.array(*_QUARTER_SHARE_COLUMNS))
    )
    model = KMeans(
        k=num_clusters,
        seed=seed,
        initSteps=3,
        maxIter=40,
        tol=2e-3,
        predictionCol="segment",
    ).fit(features)
    return model.transform(features).drop("features")


def predict_categories(products: DataFrame, is_held_out: Column) -> DataFrame:
    """Predict categories for unlabelled and held-out products with naive Bayes trained on the remaining products.

    Held-out products keep their `actual_category` so that accuracy can be measured. The model is
    stored as a table of counts, so the number of terms and categories is not capped.
    """
    product_terms = products.select(
        "product_id",
        normalize_label("product_category").alias("actual_category"),
        F.explode(F.array_distinct(_product_terms())).alias("term"),
        is_held_out.alias("is_held_out"),
    )
    is_training = F.isnotnull("actual_category") & ~F.col("is_held_out")
    training = product_terms.where(is_training)
    to_predict = product_terms.where(~is_training)
    term_counts = materialize(
        training.groupBy(F.col("actual_category").alias("category"), "term").count()
    )
    smoothed_total = (
        F.sum("count") + _SMOOTHING * term_counts.select("term").distinct().count()
    )
    category_stats = term_counts.groupBy("category").agg(
        F.ln(F.max("count")).alias("log_prior"),
        F.ln(_SMOOTHING / smoothed_total).alias("log_unseen"),
    )

    product_cols = ["product_id", "actual_category"]
    known_terms = lookup(to_predict, term_counts, "term", "semi")
    known_terms = materialize(
        known_terms.select(
            *product_cols,
            "term",
            F.count("*").over(Window.partitionBy(*product_cols)).alias("terms"),
        )
    )
    # Every term gets the category's unseen-term log probability; only terms observed in that category add a gain.
    grouped = lookup(known_terms, term_counts, "term").groupBy(
        *product_cols, "terms", "category"
    )
    scored = lookup(
        grouped.agg(F.sum(F.log1p(F.col("count") / _SMOOTHING)).alias("gain")),
        category_stats,
        "category",
    )
    loss = -F.round(
        F.col("log_prior") + F.col("terms") * F.col("log_unseen") + F.col("gain"), 8
    )
    prediction = F.min_by("category", F.struct(loss, "category")).alias(
        "predicted_category"
    )
    return (
        to_predict.select(*product_cols)
        .distinct()
        .join(scored.groupBy("product_id").agg(prediction), "product_id", "left")
    )


def _product_terms() -> Column:
    """Return a product's name tokens, one tagged term per other attribute, and a term shared by all products."""
    name_tokens = F.regexp_extract_all(
        F.lower(F.coalesce("product_name", F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    attributes = {
        "item_group": normalize_label("item_group"),
        "kit_type": normalize_label("kit_type"),
        "demographic": normalize_label("demographic"),
        "channels": F.col("channels"),
        "price_band": F.floor(F.log2("retail_price") * 2),
    }
    attribute_terms = (
        F.concat_ws("=", F.lit(f"#{name}"), value.cast("string"))
        for name, value in attributes.items()
    )
    return F.concat(name_tokens, F.array(*attribute_terms, F.lit("#product")))
