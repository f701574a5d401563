"""Recurring full reloads, in which each delivery that passes validation overwrites its feed's entire target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.contacts import CHECKED_FIELDS, STANDARD_RULES, with_full_name
from feedgate.operators.groups import newest
from feedgate.operators.joins import sparse_lookup_join
from feedgate.operators.rules import is_kept, is_violating
from feedgate.quality.deliveries import DELIVERY_ORDER
from feedgate.sources.feed_targets import FeedTargets
from feedgate.sources.filesystem import join_uri
from feedgate.sources.scratch import output_folder
from feedgate.sources.tables import LINE_KEY, read_table


def scheduled_full_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload each feed's target to match the result of replaying all its deliveries in order.

    Only the latest valid delivery determines the final state, so only its lines are written. If it has no lines,
    the target is empty.
    """
    lines_df = read_table(spark, data_dir, "contact_rows")
    failed_deliveries_df = (
        lines_df.filter(is_violating(STANDARD_RULES)).select("delivery_id").distinct()
    )
    deliveries_df = read_table(spark, data_dir, "deliveries").select(
        "feed_id", *DELIVERY_ORDER
    )
    latest_deliveries_df = newest(
        deliveries_df.join(failed_deliveries_df, "delivery_id", "left_anti"),
        ["feed_id"],
        DELIVERY_ORDER,
    )

    columns = [*LINE_KEY, "contact_id", *CHECKED_FIELDS]
    filtered_df = lines_df.filter(is_kept(STANDARD_RULES)).select(*columns)
    latest_lines_df = sparse_lookup_join(
        filtered_df,
        latest_deliveries_df.select("feed_id", "delivery_id"),
        ["delivery_id"],
    )
    output_df = with_full_name(latest_lines_df.select("feed_id", *columns).distinct())

    targets = FeedTargets(join_uri(output_folder(spark, output, "reload"), "targets"))
    targets.replace(output_df)
    return targets.read(spark, output_df.schema)
