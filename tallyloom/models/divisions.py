"""Classification of products into divisions by name, description and price level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import words
from tallyloom.operators.catalogue import filter_listed_divisions
from tallyloom.operators.joins import join_lookup
from tallyloom.workspace import materialize

_SMOOTHING = 0.1
# Every SKU has this feature, so its count in a division equals the number of SKUs in that division.
_CLASS_PRIOR_TOKEN = ""


def _unigrams_and_bigrams(column_name: str) -> Column:
    tokens = F.coalesce(words(F.col(column_name)), F.array())
    bigrams = F.zip_with(
        tokens,
        F.slice(tokens, 2, F.size(tokens)),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )
    return F.concat(tokens, F.array_compact(bigrams))


def _features(products: DataFrame, order_data: DataFrame) -> DataFrame:
    """Return distinct ``sku_id`` and ``feature`` rows: unigrams, bigrams and a price bucket (rounded mean log2)."""
    tokens = F.concat(
        F.array(F.lit(_CLASS_PRIOR_TOKEN)),
        _unigrams_and_bigrams("shortname"),
        _unigrams_and_bigrams("description"),
    )
    prices_by_sku = order_data.filter(F.col("price") > 0).groupBy("mat_no")
    price_buckets = prices_by_sku.agg(
        F.format_string("price:%d", F.floor(F.avg(F.log2("price")) + 0.5))
    )
    return (
        products.select("sku_id", F.explode(tokens).alias("feature"))
        .union(price_buckets)
        .distinct()
    )


def predict_divisions(
    products: DataFrame, divisions: DataFrame, order_data: DataFrame
) -> DataFrame:
    """Return each SKU's ``known_division`` and its ``predicted_division`` from a multinomial naive Bayes model.

    The model consists of counts, so each SKU's own contribution can be subtracted. This gives exact
    leave-one-out predictions, and a mislabelled product shows up as a mismatch between the two columns.
    """
    labels = (
        filter_listed_divisions(products, divisions)
        .groupBy("sku_id")
        .agg(F.min("division_name").alias("known"))
    )
    skus = products.select("sku_id").dropna().distinct().join(labels, "sku_id", "left")
    features = materialize(_features(products, order_data).join(skus, "sku_id"))
    vocabulary_size = features.select("feature").distinct().count()

    feature_counts = (
        features.dropna(subset="known")
        .groupBy("feature", F.col("known").alias("division"))
        .count()
    )
    division_totals = feature_counts.groupBy("division").agg(
        F.sum("count").alias("division_features")
    )
    sku_totals = features.groupBy("sku_id", "known").agg(F.count("*").alias("length"))

    is_own_division = F.col("division").eqNullSafe(F.col("known")).cast("int")
    leave_one_out_count = F.col("count") - is_own_division
    likelihood_terms = (
        join_lookup(features, feature_counts, ["feature"])
        .groupBy("sku_id", "division")
        .agg(
            F.sum(F.log1p(leave_one_out_count / _SMOOTHING)).alias("evidence"),
            F.max(
                F.when(F.col("feature") == _CLASS_PRIOR_TOKEN, leave_one_out_count)
            ).alias("members"),
        )
    )
    denominator = (
        F.col("division_features")
        - is_own_division * F.col("length")
        + _SMOOTHING * vocabulary_size
    )
    score = F.log("members") + F.col("evidence") - F.col("length") * F.log(denominator)
    sort_key = F.struct(F.col("members") == 0, -F.round(score, 9), "division")
    return (
        sku_totals.join(
            likelihood_terms.join(division_totals, "division"), "sku_id", "left"
        )
        .groupBy("sku_id", F.col("known").alias("known_division"))
        .agg(F.min_by("division", sort_key).alias("predicted_division"))
    )
