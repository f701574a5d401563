"""Entity resolution: train on hand-labelled pairs to predict whether two contact records are the same person."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.text import extract_digits
from feedgate.operators.joins import salted_join
from feedgate.sources.scratch import snapshot
from feedgate.sources.tables import CONTACT_FIELDS, read_table

_MISSING_SIMILARITY = -1.0
_COUNTED_EDITS, _GRAM = 12, 3
_PERSONAL_DETAILS = ("phone", "mailbox", "address")


def pair_features(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add a ``features`` array to ``pairs``. The features are symmetric in the left and right contact."""
    normalized = _comparable_fields()
    profiles = contacts.select(
        "contact_id",
        F.struct(*[value.alias(name) for name, value in normalized.items()]),
    )
    for side in ("left", "right"):
        pairs = salted_join(
            pairs, profiles.toDF(f"{side}_id", side), [f"{side}_id"], "left"
        )

    def compare(left_field: str, right_field: str) -> Column:
        return _similarity(F.col(f"left.{left_field}"), F.col(f"right.{right_field}"))

    swapped_name_score = F.least(
        compare("first_name", "last_name"), compare("last_name", "first_name")
    )
    compared = pairs.withColumn(
        "features",
        F.array(*[compare(name, name) for name in normalized], swapped_name_score),
    )
    return compared.withColumn(
        "features", _with_summary_features(F.col("features"), list(normalized))
    ).drop("left", "right")


def _with_summary_features(scores: Column, fields: list[str]) -> Column:
    """Append cross-field scores; with few labels, trees struggle to learn that any of several fields can match."""
    first, last, *details = (
        scores[fields.index(name)]
        for name in ("first_name", "last_name", *_PERSONAL_DETAILS)
    )
    name_score = F.greatest(F.least(F.abs(first), F.abs(last)), scores[len(fields)])
    valid_scores = F.filter(scores, lambda score: score != _MISSING_SIMILARITY)
    mean = F.try_divide(
        F.aggregate(valid_scores, F.lit(0.0), lambda acc, score: acc + score),
        F.size(valid_scores),
    )
    return F.concat(
        scores,
        F.array(
            name_score,
            F.greatest(*details),
            F.coalesce(mean, F.lit(_MISSING_SIMILARITY)),
        ),
    )


def _comparable_fields() -> dict[str, Column]:
    fields = {name: F.lower(F.trim(name)) for name in CONTACT_FIELDS}
    fields["phone"] = extract_digits(F.col("phone"))
    fields["mailbox"] = F.substring_index(fields["email"], "@", 1)
    return fields


def _similarity(left: Column, right: Column) -> Column:
    """Return the normalized edit similarity, from 0 to 1 (equal), or ``_MISSING_SIMILARITY`` if either is missing.

    Levenshtein distance is exact up to ``_COUNTED_EDITS``. Beyond that it is estimated from n-gram overlap, since an
    n-gram is preserved only if none of its characters is edited. Both take linear time, with no jump at the threshold.
    """
    max_len = F.greatest(F.length(left), F.length(right))
    left_ngrams = _ngrams(left)
    right_ngrams = _ngrams(right)
    dice_score = (
        2
        * F.size(F.array_intersect(left_ngrams, right_ngrams))
        / (F.size(left_ngrams) + F.size(right_ngrams))
    )
    estimated_distance = F.greatest(
        max_len * (1 - F.pow(dice_score, 1 / _GRAM)), F.lit(_COUNTED_EDITS + 1)
    )
    edit_distance = F.coalesce(
        F.nullif(F.levenshtein(left, right, _COUNTED_EDITS), F.lit(-1)),
        estimated_distance,
    )
    return F.when((left != "") & (right != ""), 1 - edit_distance / max_len).otherwise(
        _MISSING_SIMILARITY
    )


def _ngrams(value: Column) -> Column:
    padded = F.concat(F.lit(" "), value, F.lit(" "))
    return F.array_distinct(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{_GRAM}}}))"))
    )


def learn_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test pairs with a random forest trained only on the labelled training pairs.

    A forest tolerates label noise and can learn that a shared address is weak evidence when first names differ,
    as in a household. If either class is absent from the training set, every pair gets the smoothed match rate.
    """
    is_training = (F.col("fold") == "train") & F.col("same_person").isNotNull()
    pairs = read_table(spark, data_dir, "pair_reviews").filter(
        is_training | (F.col("fold") == "test")
    )
    featurized = snapshot(
        pair_features(pairs, read_table(spark, data_dir, "contacts")),
        labelled=F.count_if(is_training),
        same=F.count_if(is_training & F.col("same_person")),
    )
    n_labelled = featurized.metrics["labelled"]
    n_matches = featurized.metrics["same"]
    vectors = featurized.rows.withColumn("features", array_to_vector(F.col("features")))
    test_df = vectors.filter(F.col("fold") == "test").select("pair_id", "features")

    if 0 < n_matches < n_labelled:
        train_df = vectors.filter(is_training).select(
            "features", F.col("same_person").cast("double").alias("label")
        )
        # With 0/1 labels, a regression forest predicts the match rate among similar pairs.
        forest = RandomForestRegressor(
            predictionCol="score",
            numTrees=30,
            maxDepth=7,
            minInstancesPerNode=2,
            seed=0,
        )
        scored = forest.fit(train_df).transform(test_df)
    else:
        scored = test_df.withColumn("score", F.lit((n_matches + 1) / (n_labelled + 3)))
    return scored.select("pair_id", "score", (F.col("score") >= 0.5).alias("predicted"))
