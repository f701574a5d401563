"""Validation of all feed specs before any feed runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.json_text import (
    allow_duplicate_keys,
    json_type,
    get_member,
    parse_object,
    get_string_member,
)
from feedgate.functions.text import first_matching_name
from feedgate.operators.joins import lookup_join
from feedgate.operators.running import with_running_aggregates, total
from feedgate.sources.scratch import snapshot
from feedgate.sources.tables import read_table

CONNECTORS = ("s3",)
FILE_TYPES = ("csv", "json", "parquet", "orc", "avro")
# Append is excluded because feeds run unattended and every retry would write duplicate rows.
MODES = ("overwrite", "errorifexists")


def read_endpoints(specs: DataFrame) -> DataFrame:
    """Parse each feed's spec into ``document``, ``source``, ``destination`` and ``target`` (the first destination)."""
    allow_duplicate_keys(specs.sparkSession)
    documents = specs.select("feed_id", parse_object(F.col("spec")).alias("document"))
    document = F.col("document")
    destination = F.col("destination")
    endpoints = documents.withColumns(
        {
            "source": get_member(document, "$.source"),
            "destination": get_member(document, "$.destination"),
        }
    )
    return endpoints.withColumn(
        "target", F.coalesce(get_member(destination, "$[0]"), destination)
    )


def endpoint_folder(endpoint: Column) -> Column:
    """Return an endpoint's ``(bucket, path)`` struct, or null if either is unset."""
    bucket = get_string_member(endpoint, "$.details.bucket")
    path = get_string_member(endpoint, "$.details.path")
    is_set = ~bucket.isin("", "None") & ~path.isin("", "None")
    return F.when(is_set, F.struct(bucket.alias("bucket"), path.alias("path")))


def read_folders(specs: DataFrame) -> DataFrame:
    """Return each feed's ``source`` and ``target`` folder, or null where the spec does not set one."""
    return read_endpoints(specs).select(
        "feed_id",
        *[endpoint_folder(F.col(side)).alias(side) for side in ("source", "target")],
    )


def validate_feed_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first validation error in each feed's spec, or null if the spec is valid."""
    source, target = F.col("source"), F.col("target")
    endpoints = read_endpoints(read_table(spark, data_dir, "feed_specs"))
    with_folders = endpoints.withColumns(
        {"from": endpoint_folder(source), "to": endpoint_folder(target)}
    )

    def has_invalid_value(json_path: str, allowed: tuple[str, ...]) -> Column:
        source_value, target_value = (
            F.lower(get_string_member(side, json_path)) for side in (source, target)
        )
        both_allowed = source_value.isin(*allowed) & target_value.isin(*allowed)
        return ~both_allowed.eqNullSafe(True)

    has_mode = json_type(get_member(target, "$.mode")) != "null"
    error_conditions = {
        "unreadable": F.col("document").isNull(),
        "no_source": ~json_type(source).eqNullSafe("object"),
        "no_target": ~json_type(target).eqNullSafe("object"),
        "connector": has_invalid_value("$.connector", CONNECTORS),
        "filetype": has_invalid_value("$.details.filetype", FILE_TYPES),
        "location": F.col("from").isNull() | F.col("to").isNull(),
        "mode": has_mode
        & ~get_string_member(target, "$.mode").isin(*MODES).eqNullSafe(True),
        "overwrites_source": (F.col("from.bucket") == F.col("to.bucket"))
        & F.col("from.path").startswith(F.col("to.path")),
        "extra_destinations": get_member(F.col("destination"), "$[1]").isNotNull(),
    }
    return with_folders.select(
        "feed_id", first_matching_name(error_conditions).alias("problem")
    )


def target_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeds that would overwrite other feeds' output in the same folder or a subfolder.

    Paths with a given prefix sort directly after that prefix. The number of feeds under a folder is therefore the
    difference in a running count between the start and end of its prefix range, which avoids a pairwise self-join.
    """
    folders = snapshot(
        read_folders(read_table(spark, data_dir, "feed_specs")).select(
            "feed_id", "target"
        )
    ).rows
    targets = folders.filter(F.col("target").isNotNull()).select("feed_id", "target.*")
    feed_counts = targets.groupBy("bucket", "path").agg(F.count("*").alias("n_feeds"))

    # Hex encoding preserves sort order, and the "Z" sentinel sorts after every path with this prefix.
    start = F.struct(F.hex("path").alias("place"), F.col("n_feeds").alias("n_here"))
    end = F.struct(
        F.concat(F.hex("path"), F.lit("Z")).alias("place"),
        F.lit(0).cast("bigint").alias("n_here"),
    )
    bounds = feed_counts.select("bucket", "path", F.inline(F.array(start, end)))
    running_counts = with_running_aggregates(
        bounds, ["bucket"], ["place"], before={"n_before": total(F.col("n_here"))}
    )
    n_inclusive = F.col("n_before") + F.col("n_here")
    collisions = (
        running_counts.groupBy("bucket", "path")
        .agg(
            (F.sum("n_here") - 1).alias("n_same"),
            (F.max(n_inclusive) - F.min(n_inclusive)).alias("n_inside"),
        )
        .filter((F.col("n_same") > 0) | (F.col("n_inside") > 0))
    )
    return lookup_join(targets, collisions, ["bucket", "path"]).select(
        "feed_id", "bucket", "path", "n_same", "n_inside"
    )
