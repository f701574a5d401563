"""Registry of the jobs that run on a table directory, keyed by name.

A job takes a session and that directory, and returns a DataFrame. Jobs that write data also accept an ``output``
directory, which defaults to a new directory under the shared folder.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from feedgate.feeds import chains, dependencies, rule_sets, specs
from feedgate.learning import (
    column_names,
    duplicate_pairs,
    rule_suggestions,
    run_duration,
    unusual_rows,
)
from feedgate.loads import (
    changes,
    conversions,
    day_folders,
    drills,
    exports,
    quarantine,
    reloads,
    table_loads,
)
from feedgate.matching import duplicates
from feedgate.monitoring import log_files, records, runs
from feedgate.quality import casts, deliveries, profiling, rule_reports, steps
from feedgate.rawfiles import csv_files, json_files

Job = Callable[..., DataFrame]

_JOBS = (
    table_loads.load_from_spec,
    table_loads.load_to_all_destinations,
    table_loads.load_parquet_to_csv,
    table_loads.trial_load_capped,
    table_loads.publish_audit_trail,
    table_loads.stopped_delivery_log,
    quarantine.load_with_quarantine,
    reloads.scheduled_full_reload,
    day_folders.backfill_day_folders,
    drills.restart_after_stop,
    drills.roll_back_load,
    drills.incremental_load,
    changes.upsert_contacts,
    changes.reconcile_with_database,
    changes.delivery_changes,
    changes.contact_history,
    conversions.flatten_nested_to_csv,
    conversions.export_csv_lossless,
    exports.export_contacts_csv,
    exports.export_lines_avro,
    exports.export_audit_parquet,
    rule_reports.rows_matching_pattern,
    rule_reports.count_rule_violations,
    rule_reports.not_empty_funnel,
    rule_reports.delivery_gate_verdicts,
    rule_reports.feed_quality_scorecard,
    rule_reports.sampled_violation_rates,
    rule_reports.review_sample,
    profiling.profile_table_shapes,
    profiling.preview_rows,
    profiling.column_profile,
    profiling.value_shape_profile,
    profiling.approx_length_quantiles,
    profiling.frequent_values,
    profiling.approx_distinct_contacts,
    deliveries.reconcile_declared_rows,
    deliveries.delivery_drift,
    deliveries.duplicate_key_report,
    deliveries.resent_deliveries,
    casts.cast_columns_to_text,
    casts.cast_text_to_types,
    steps.contact_table_shape,
    steps.first_contacts,
    steps.contacts_with_value,
    steps.contacts_matching,
    steps.named_contacts,
    steps.contacts_with_full_name,
    steps.deliveries_as_text,
    steps.deliveries_in_local_time,
    steps.deliveries_left_empty,
    steps.contact_table_verdict,
    steps.contact_table_violations,
    csv_files.csv_header_drift,
    csv_files.quarantine_malformed_csv,
    csv_files.load_raw_csv_files,
    csv_files.infer_csv_types,
    json_files.json_field_census,
    log_files.parse_audit_logs,
    records.audit_local_time,
    records.error_signatures,
    records.stage_durations,
    runs.run_summary,
    runs.failure_streaks,
    runs.overlapping_runs,
    runs.missed_daily_runs,
    specs.validate_feed_specs,
    specs.target_collisions,
    rule_sets.load_by_feed_rules,
    rule_sets.rule_set_impact,
    chains.run_feed_chains,
    dependencies.feed_run_order,
    dependencies.stale_downstream_feeds,
    duplicates.near_duplicate_contacts,
    duplicates.cluster_duplicate_contacts,
    duplicate_pairs.learn_duplicate_pairs,
    column_names.learn_headerless_columns,
    run_duration.learn_run_duration,
    rule_suggestions.suggest_rules,
    unusual_rows.flag_unusual_rows,
)
JOBS: dict[str, Job] = {job.__name__: job for job in _JOBS}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0].replace("``", "")


def get_reference_sql(job: Job) -> str | None:
    """Return the job's reference DuckDB query, or None if its result cannot be expressed in SQL."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text("utf-8") if sql_path.exists() else None
