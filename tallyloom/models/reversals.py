"""Reversal risk of production entries, predicted from features known at posting time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_lookup
from tallyloom.operators.production import production_ledger
from tallyloom.workspace import materialize, materialize_and_measure

# Target encoding smooths the rate for each material or quantity with this many pseudo-entries at the base rate.
_PRIOR_ENTRIES = 20
_NIGHT_END_HOUR = 6


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _with_target_encoding(
    entries: DataFrame, training_entries: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Add ``<key>_odds``: the smoothed leave-one-out log odds of reversal among training entries with the same key."""
    key_stats = training_entries.groupBy(key).agg(
        F.count("*").alias("seen"), F.count_if("taken").alias("cancelled")
    )
    entry_count = F.coalesce(F.col("seen") - F.col("training").cast("int"), F.lit(0))
    reversed_count = F.coalesce(
        F.col("cancelled") - (F.col("training") & F.col("taken")).cast("int"), F.lit(0)
    )
    rate = (reversed_count + _PRIOR_ENTRIES * base_rate) / (
        entry_count + _PRIOR_ENTRIES
    )
    return join_lookup(entries, key_stats, [key], "left").select(
        *entries.columns, _log_odds(rate).alias(f"{key}_odds")
    )


def score_reversal_risk(ledger_entries: DataFrame, score_from: date) -> DataFrame:
    """Return ``risk`` and the outcome ``was_reversed`` for each positive entry posted on or after ``score_from``.

    A logistic regression is trained on the earlier entries. Its features are the entry's quantity and posting hour,
    the numbers of similar entries already booked and still open, and target encodings of its material and quantity.
    """
    entries = (
        production_ledger(ledger_entries)
        .positives()
        .filter(F.isnotnull("posted_at"))
        .drop("prodorder")
    )
    entries = entries.withColumn(
        "training", F.col("posted_at").cast("date") < score_from
    )
    entries, (training_count, reversed_count) = materialize_and_measure(
        entries,
        F.array(F.count_if("training"), F.count_if(F.col("training") & F.col("taken"))),
    )
    base_rate = (reversed_count + 1) / (training_count + 2)
    risk = F.lit(base_rate)

    if 0 < reversed_count < training_count:
        training_entries = entries.filter("training")
        for key in ("material", "quantity"):
            entries = _with_target_encoding(entries, training_entries, key, base_rate)
        feature_columns = [
            F.col("material_odds"),
            F.col("quantity_odds"),
            F.log("quantity"),
            F.hour("posted_at") < _NIGHT_END_HOUR,
            F.col("booked") == 0,
            F.col("waiting") == 0,
            F.log1p("waiting"),
            (F.col("booked") - F.col("waiting")) / (F.col("booked") + 1),
        ]
        features = F.array(
            *(column.cast("double") for column in feature_columns)
        ).alias("features")
        entries = materialize(entries.select("id", "training", "taken", features))
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(
            entries.filter("training").select(
                array_to_vector("features").alias("features"),
                F.col("taken").cast("double").alias("label"),
            )
        )
        score = sum(
            F.col("features")[index] * float(weight)
            for index, weight in enumerate(model.coefficients)
        )
        risk = 1 / (1 + F.exp(-score - model.intercept))
    return entries.filter("not training").select(
        "id", risk.alias("risk"), F.col("taken").alias("was_reversed")
    )
