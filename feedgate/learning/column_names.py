"""Infer CSV column names from values alone, as required for headerless output.

A naive Bayes model learns how often each feature, such as a format mask or suffix, occurs in each contact field.
Training is a single aggregation. Each column is assigned the field that maximises the joint likelihood of its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.text import coarse_shape
from feedgate.operators.profiles import long_form
from feedgate.rawfiles.csv_files import read_headers, read_values
from feedgate.sources.scratch import snapshot
from feedgate.sources.tables import CONTACT_FIELDS, read_table

# Features are hashed into this many buckets, which caps the model at 5 MB regardless of the number of contacts.
_NUM_FEATURES = 2**16
# Additive smoothing: the pseudo-count for a feature never observed in a field.
_SMOOTHING = 0.1


def _hash_features(value: Column) -> Column:
    """Return the hashed feature indices of ``value``. Every value also emits index 0, which tracks the value count."""
    text = F.lower(F.trim(value))
    features = [
        coarse_shape(text),
        F.length(text),
        F.substring_index(text, " ", -1),
        F.left(text, F.lit(3)),
        *[F.right(text, F.lit(length)) for length in (2, 3, 4)],
    ]
    indices = [
        1 + F.pmod(F.hash(F.lit(i), feature), F.lit(_NUM_FEATURES))
        for i, feature in enumerate(features)
    ]
    return F.array(F.lit(0), *indices)


def train(contacts: DataFrame) -> DataFrame:
    """Compute the log-likelihood of each hashed feature (``slot``) given each contact field."""
    values = long_form(contacts, {name: F.col(name) for name in CONTACT_FIELDS}).filter(
        F.col("value") != ""
    )
    features = values.select(
        "column_name", F.explode(_hash_features(F.col("value"))).alias("slot")
    )
    counts = snapshot(
        features.groupBy("slot").agg(
            *[
                F.count_if(F.col("column_name") == name).alias(name)
                for name in CONTACT_FIELDS
            ]
        ),
        **{
            name: F.max(F.when(F.col("slot") == 0, F.col(name)))
            for name in CONTACT_FIELDS
        },
    )
    n_values = {name: counts.metrics[name] or 1 for name in CONTACT_FIELDS}
    min_probability = _SMOOTHING / max(n_values.values())
    log_likelihoods = [
        F.log(F.col(name) / n_values[name] + min_probability).alias(name)
        for name in CONTACT_FIELDS
    ]
    return counts.rows.select("slot", *log_likelihoods)


def predict_column_names(values: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``n_values`` and the most likely ``predicted_name`` for each ``(file_id, position)`` in ``values``."""
    features = values.select(
        "file_id", "position", F.explode(_hash_features(F.col("value"))).alias("slot")
    )
    scores = [
        F.struct(F.sum(name).alias("score"), F.lit(name).alias("name"))
        for name in CONTACT_FIELDS
    ]
    return (
        features.join(F.broadcast(model), "slot", "left")
        .groupBy("file_id", "position")
        .agg(
            F.count_if(F.col("slot") == 0).alias("n_values"),
            F.greatest(*scores)["name"].alias("predicted_name"),
        )
    )


def learn_headerless_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the nine contact fields and predict a name for every non-empty column in the raw CSV files."""
    lines = read_table(spark, data_dir, "csv_lines")
    values = read_values(lines, snapshot(read_headers(lines)))
    return predict_column_names(values, train(read_table(spark, data_dir, "contacts")))
