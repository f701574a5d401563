"""Find likely duplicate contacts as candidates for merging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.text import extract_digits
from feedgate.operators.graphs import connected_components
from feedgate.operators.joins import lookup_join
from feedgate.operators.similarity import find_similar_pairs
from feedgate.sources.tables import read_table

_PHONE_DIGITS = 10


def email_key(email: Column) -> Column:
    """Return the trimmed, lowercased email, or null if it does not contain ``@``."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def phone_key(phone: Column) -> Column:
    """Return the digits of a phone number, or null unless there are exactly ten."""
    digits = extract_digits(phone)
    return F.when(F.length(digits) == _PHONE_DIGITS, digits)


def near_duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of contacts in the same ZIP code whose lowercased full names are within edit distance 2."""
    contacts_df = read_table(spark, data_dir, "contacts").dropna(
        subset=["first_name", "last_name", "zip"]
    )
    names_df = contacts_df.select(
        F.col("contact_id").alias("id"),
        F.col("zip").alias("group"),
        F.lower(F.concat("first_name", "last_name")).alias("text"),
    )
    return find_similar_pairs(names_df).withColumnRenamed("group", "zip")


def cluster_duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts that are transitively connected by a shared email or phone number.

    Each contact is linked only to the lowest contact ID with the same match key, so a common placeholder value
    produces one edge per contact rather than one per pair.
    """
    contacts_df = read_table(spark, data_dir, "contacts")
    # Email keys always contain '@' and phone keys never do, so they can share a column without collisions.
    match_keys = F.array(email_key(F.col("email")), phone_key(F.col("phone")))
    keys_df = contacts_df.select(
        F.col("contact_id").alias("a"), F.explode(match_keys).alias("key")
    ).dropna()
    shared_keys_df = (
        keys_df.groupBy("key")
        .agg(F.min("a").alias("b"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    clusters_df = connected_components(
        lookup_join(keys_df, shared_keys_df.drop("n"), ["key"])
    )
    return contacts_df.join(
        clusters_df.withColumnRenamed("node", "contact_id"), "contact_id", "left"
    ).select(
        "contact_id",
        F.coalesce("component", "contact_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
