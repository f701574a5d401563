"""Change data capture from repeated full exports: upserts, snapshot diffs and history tracking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import get_latest_valid_versions, get_latest_versions
from feedgate.functions.text import concat_matching_names
from feedgate.operators.groups import newest, thinned
from feedgate.operators.joins import lookup_join
from feedgate.operators.running import (
    running_max,
    running_min,
    with_running_aggregates,
    total,
)
from feedgate.quality.deliveries import DELIVERY_ORDER
from feedgate.session import get_min_slice_rows, get_shuffle_partitions
from feedgate.sources.filesystem import join_uri
from feedgate.sources.keyed_table import KeyedTable
from feedgate.sources.scratch import output_folder, store
from feedgate.sources.tables import CONTACT_FIELDS, LINE_KEY, SCHEMAS, read_table

# Employer and address fields tracked in the contact history.
HISTORY_FIELDS = ("company_name", "address", "city", "state", "zip")
# Number of lines compared per task, which bounds the size of each task's sort.
_LINES_PER_TASK = 500_000


def contact_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the merged contact table. ``action`` is each row's last operation: unchanged, inserted or updated."""
    return KeyedTable(
        spark, folder, f"{SCHEMAS['contacts']}, action string", ["contact_id"]
    )


def merge_contacts(table: KeyedTable, lines_df: DataFrame) -> None:
    """Upsert the latest valid line for each contact, writing only new or changed contacts."""
    source_df = get_latest_valid_versions(lines_df).select(
        "contact_id", *CONTACT_FIELDS
    )
    target_df = table.read().select(
        "contact_id", F.struct(*CONTACT_FIELDS).alias("stored")
    )
    changed_df = source_df.join(target_df, "contact_id", "left").filter(
        ~F.struct(*CONTACT_FIELDS).eqNullSafe(F.col("stored"))
    )
    action = F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
    table.upsert(
        changed_df.select("contact_id", *CONTACT_FIELDS, action.alias("action"))
    )


def upsert_contacts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered lines into the contact table instead of running a full reload. No rows are deleted."""
    table = contact_table(
        spark, join_uri(output_folder(spark, output, "upsert"), "target")
    )
    table.upsert(
        read_table(spark, data_dir, "contacts").withColumn(
            "action", F.lit("unchanged")
        ),
        version=0,
    )
    merge_contacts(table, read_table(spark, data_dir, "contact_rows"))
    return table.read()


def reconcile_with_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the table with each contact's latest line and report unmatched contacts and field mismatches."""
    fields = F.struct(*CONTACT_FIELDS)
    database_df = read_table(spark, data_dir, "contacts").select(
        "contact_id", fields.alias("stored")
    )
    delivered_df = get_latest_versions(
        read_table(spark, data_dir, "contact_rows")
    ).select("contact_id", fields.alias("sent"))

    def build_discrepancy(
        name: str, status: str, database_value: Column, delivered_value: Column
    ) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(status).alias("status"),
            database_value.alias("database_value"),
            delivered_value.alias("delivered_value"),
        )

    null_string = F.lit(None).cast("string")
    field_mismatches = [
        F.when(
            differs,
            build_discrepancy(
                name, "different", F.col(f"stored.{name}"), F.col(f"sent.{name}")
            ),
        )
        for name, differs in _field_differences("stored", "sent").items()
    ]
    discrepancies = (
        F.when(
            F.col("sent").isNull(),
            F.array(build_discrepancy("*", "only_database", null_string, null_string)),
        )
        .when(
            F.col("stored").isNull(),
            F.array(build_discrepancy("*", "only_delivered", null_string, null_string)),
        )
        .otherwise(F.array_compact(F.array(*field_mismatches)))
    )
    return database_df.join(delivered_df, "contact_id", "full").select(
        "contact_id", F.inline(discrepancies)
    )


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts that each delivery added, removed or changed relative to its feed's previous delivery.

    Each line is emitted twice: as the new side of its own delivery's diff and as the old side of the next one's.
    This co-locates both sides of each contact in a single shuffle. Sorting happens only after the shuffle, where
    the partition count scales with the input. Before it, each task would sort its entire input for little reduction.
    """
    sort_key = F.struct(*DELIVERY_ORDER)
    deliveries_df = read_table(spark, data_dir, "deliveries").select(
        "feed_id", *DELIVERY_ORDER
    )
    adjacent_df = with_running_aggregates(
        deliveries_df,
        ["feed_id"],
        DELIVERY_ORDER,
        {"previous": running_max(sort_key)},
        {"next": running_min(sort_key)},
    )
    adjacent_ids_df = adjacent_df.select(
        "delivery_id",
        F.col("previous.delivery_id").alias("previous_id"),
        F.col("next.delivery_id").alias("next_id"),
    )
    lines_df = read_table(spark, data_dir, "contact_rows").select(
        *LINE_KEY, "contact_id", *CONTACT_FIELDS
    )
    n_lines = lines_df.count()
    n_partitions = max(get_shuffle_partitions(spark), n_lines // _LINES_PER_TASK + 1)
    max_rows = max(get_min_slice_rows(spark), n_lines // n_partitions)
    pruned_df = thinned(
        lines_df.filter(F.col("contact_id").isNotNull()),
        ["delivery_id", "contact_id"],
        ["line_no"],
        max_rows,
    )
    enriched_df = lookup_join(pruned_df, adjacent_ids_df, ["delivery_id"])

    def build_diff_side(later_col: str, earlier_col: str, is_new: bool) -> Column:
        return F.struct(
            F.col(later_col).alias("later"),
            F.col(earlier_col).alias("earlier"),
            F.lit(is_new).alias("is_new"),
        )

    diff_sides_df = enriched_df.select(
        "contact_id",
        "line_no",
        F.struct(*CONTACT_FIELDS).alias("fields"),
        F.inline(
            F.array(
                build_diff_side("delivery_id", "previous_id", True),
                build_diff_side("next_id", "delivery_id", False),
            )
        ),
    ).dropna(subset=["later", "earlier"])
    repartitioned_df = diff_sides_df.repartition(n_partitions, "later", "contact_id")
    paired_df = repartitioned_df.groupBy("later", "contact_id", "earlier").agg(
        F.max_by("fields", F.when(F.col("is_new"), F.col("line_no"))).alias("new"),
        F.max_by("fields", F.when(~F.col("is_new"), F.col("line_no"))).alias("old"),
    )

    new, old = F.col("new"), F.col("old")
    return paired_df.filter(~new.eqNullSafe(old)).select(
        F.col("later").alias("delivery_id"),
        "contact_id",
        F.col("earlier").alias("previous_id"),
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        F.when(
            old.isNotNull() & new.isNotNull(),
            concat_matching_names(_field_differences("old", "new")),
        ).alias("changed_columns"),
    )


def contact_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each contact's employer and address history as SCD Type 2 versions with validity intervals.

    Versions are ordered by the sender's edit time rather than arrival time, to handle late and duplicate exports.
    """
    lines_df = read_table(spark, data_dir, "contact_rows").dropna(
        subset=["contact_id", "changed_at"]
    )
    fields = F.col("fields")
    changed_at = F.col("changed_at")
    tracked_df = lines_df.select(
        "contact_id", "changed_at", *LINE_KEY, F.struct(*HISTORY_FIELDS).alias("fields")
    )
    edits_df = newest(tracked_df, ["contact_id", "changed_at"], LINE_KEY).drop(
        *LINE_KEY
    )

    window_args = {"keys": ["contact_id"], "order": ["changed_at"]}
    with_previous_df = with_running_aggregates(
        edits_df,
        **window_args,
        before={"previous": running_max(F.struct(changed_at, fields))},
    )
    changed_df = with_previous_df.filter(
        ~fields.eqNullSafe(F.col("previous.fields"))
    ).drop("previous")
    versions_df = with_running_aggregates(
        changed_df,
        **window_args,
        before={"earlier": total(F.lit(1))},
        after={"valid_to": running_min(changed_at)},
    )

    history_df = versions_df.select(
        "contact_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "fields.*",
        changed_at.alias("valid_from"),
        "valid_to",
    )
    return store(
        history_df, join_uri(output_folder(spark, output, "history"), "history")
    )


def _field_differences(left: str, right: str) -> dict[str, Column]:
    """Map each contact field to a null-safe inequality check between two struct columns."""
    return {
        name: ~F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
        for name in CONTACT_FIELDS
    }
