"""Tests for the ML jobs: accuracy on held-out data and detection of injected anomalies."""

from __future__ import annotations

import csv
from datetime import datetime, timedelta
from math import isfinite
from random import Random
from statistics import mean, median

import pyarrow.parquet as pq
import pytest

from feedgate.learning.column_names import learn_headerless_columns
from feedgate.learning.duplicate_pairs import _similarity, learn_duplicate_pairs
from feedgate.learning.rule_suggestions import suggest_rules
from feedgate.learning.run_duration import learn_run_duration
from feedgate.monitoring.runs import run_summary
from feedgate.sources.tables import CONTACT_FIELDS, table_uri
from tests.tables import make_line, collect_sorted_rows, write_tables


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_uri(data_dir, table_name)).to_pylist()


def test_duplicate_detection_is_accurate_and_symmetric_on_held_out_pairs(
    spark, sample_dir, tmp_path
):
    pairs = read_stored_rows(sample_dir, "pair_reviews")
    test_pairs = [pair for pair in pairs if pair["fold"] == "test"]
    unlabeled_pairs = [{**pair, "same_person": None} for pair in test_pairs]
    swapped_pairs = [
        {
            **pair,
            "pair_id": -pair["pair_id"],
            "left_id": pair["right_id"],
            "right_id": pair["left_id"],
        }
        for pair in unlabeled_pairs
    ]
    input_pairs = (
        [pair for pair in pairs if pair["fold"] == "train"]
        + unlabeled_pairs
        + swapped_pairs
    )
    data_dir = write_tables(
        tmp_path,
        contacts=read_stored_rows(sample_dir, "contacts"),
        pair_reviews=input_pairs,
    )
    predictions = {
        row.pair_id: row for row in learn_duplicate_pairs(spark, data_dir).collect()
    }

    assert len(predictions) == 2 * len(test_pairs)
    assert all(
        predictions[pair["pair_id"]].score == predictions[-pair["pair_id"]].score
        for pair in test_pairs
    )
    outcomes = [
        (predictions[pair["pair_id"]].predicted, pair["same_person"])
        for pair in test_pairs
        if pair["same_person"] is not None
    ]
    true_positives = outcomes.count((True, True))
    assert (
        2
        * true_positives
        / (
            2 * true_positives
            + outcomes.count((True, False))
            + outcomes.count((False, True))
        )
        >= 0.9
    )


def test_long_string_similarity_decreases_gradually_with_edit_distance(spark):
    chars = [chr(0x4E00 + n) for n in range(200)]
    variants = [
        "".join(
            "x" if i in range(0, 5 * n, 5) else char for i, char in enumerate(chars)
        )
        for n in (12, 13, 30)
    ]
    pairs_df = spark.createDataFrame(
        [("".join(chars), variant) for variant in variants], "a string, b string"
    )
    scores = [
        row[0] for row in pairs_df.select(_similarity(pairs_df.a, pairs_df.b)).collect()
    ]
    assert scores[0] > scores[1] > scores[0] - 0.02 and scores[1] > scores[2] > 0.6


@pytest.mark.parametrize("labels", [[], [True], [False, None]])
def test_pairs_are_scored_with_insufficient_training_data(spark, tmp_path, labels):
    pairs = [
        {
            "pair_id": n,
            "left_id": 1,
            "right_id": 2,
            "fold": "train",
            "same_person": label,
        }
        for n, label in enumerate(labels)
    ]
    data_dir = write_tables(
        tmp_path,
        pair_reviews=[
            *pairs,
            {"pair_id": 9, "left_id": 1, "right_id": 1, "fold": "test"},
        ],
    )
    ((pair_id, score, predicted),) = collect_sorted_rows(
        learn_duplicate_pairs(spark, data_dir)
    )
    assert pair_id == 9 and 0 <= score <= 1 and predicted == (score >= 0.5)


def test_column_names_are_predicted_from_values(spark, sample_dir):
    first_lines = [
        row for row in read_stored_rows(sample_dir, "csv_lines") if row["line_no"] == 1
    ]
    headers = {
        row["file_id"]: next(csv.reader([row["line"].lstrip("﻿").lower()]))
        for row in first_lines
    }
    predictions = (
        learn_headerless_columns(spark, sample_dir).filter("n_values >= 5").collect()
    )
    outcomes = [
        (row.predicted_name, headers[row.file_id][row.position - 1])
        for row in predictions
    ]
    is_correct = [
        predicted == name for predicted, name in outcomes if name in CONTACT_FIELDS
    ]
    assert len(is_correct) > 200 and mean(is_correct) >= 0.97


def test_column_name_prediction_ignores_misleading_header(spark, sample_dir, tmp_path):
    raw_lines = [
        "zip,city,email",
        'a.b@c.example,"",12345',
        "d@e.example,,",
        "broken,line",
        "zip,city,email",
    ]
    lines = [
        {"file_id": 1, "line_no": n, "line": text}
        for n, text in enumerate(raw_lines, start=1)
    ]
    data_dir = write_tables(
        tmp_path, contacts=read_stored_rows(sample_dir, "contacts"), csv_lines=lines
    )
    assert collect_sorted_rows(learn_headerless_columns(spark, data_dir)) == [
        (1, 1, 2, "email"),
        (1, 3, 1, "zip"),
    ]


def test_duration_model_outperforms_median_baseline(spark, sample_dir):
    train_df = run_summary(spark, sample_dir).filter(
        "outcome = 'finished' AND started_at < TIMESTAMP_NTZ '2024-03-07'"
    )
    median_seconds = median(
        seconds
        for (seconds,) in collect_sorted_rows(
            train_df.dropna(subset="rows_read"), "seconds"
        )
    )
    runs = collect_sorted_rows(
        learn_run_duration(spark, sample_dir), "seconds", "predicted_seconds"
    )
    assert len(runs) > 100
    baseline_mae = mean(abs(seconds - median_seconds) for seconds, _ in runs)
    assert (
        mean(abs(seconds - predicted) for seconds, predicted in runs)
        < 0.3 * baseline_mae
    )


def test_duration_model_fits_slow_feed_and_ignores_outlier_run(spark, tmp_path):
    rng = Random(0)
    runs = [
        (feed, datetime(2024, 3, 1), rng.randrange(10**5))
        for feed in range(10)
        for _ in range(40)
    ]
    runs += [(feed, datetime(2024, 3, 7), 50_000) for feed in (0, 1, 99)]
    records = []
    for run_id, (feed, start, n_rows) in enumerate(runs):
        seconds = (
            10**6 if run_id == 50 else (10 + n_rows / 1000) * (2 if feed == 0 else 1)
        )
        run = {"feed_id": feed, "run_id": run_id, "log_level": "INFO"}
        log_entries = [
            (f"Rows read: {n_rows}", start),
            ("Run finished", start + timedelta(0, seconds)),
        ]
        records += [
            {**run, "seq": seq, "logged_at": logged_at, "log_message": message}
            for seq, (message, logged_at) in enumerate(log_entries)
        ]
    predictions_df = learn_run_duration(
        spark, write_tables(tmp_path, audit_records=records)
    )
    predicted = dict(
        collect_sorted_rows(predictions_df, "feed_id", "predicted_seconds")
    )
    assert predicted == pytest.approx({0: 120, 1: 60, 99: 60}, rel=0.1)


def make_baseline_lines(
    feed_id: int, n_deliveries: int, n_lines: int, **overrides
) -> list[dict]:
    fields = {
        "feed_id": feed_id,
        "address": "1 Elm St",
        "city": "Troy",
        "zip": "01234",
        "email": "a@x.example",
        **overrides,
    }
    return [
        make_line(100 * feed_id + delivery, n, **fields)
        for delivery in range(n_deliveries)
        for n in range(n_lines)
    ]


def test_suggested_rules_match_feed_data_profile(spark, tmp_path):
    clean_rows = make_baseline_lines(1, 8, 50)
    clean_rows[0].update(first_name=None, city="a@b")
    clean_rows[60].update(city="Zone #9")
    noisy_rows = make_baseline_lines(2, 8, 50, address="Elm & Oak")
    for row in noisy_rows[::2]:
        row["email"] = None
    empty_deliveries = [{"delivery_id": 350 + n, "feed_id": 3} for n in range(8)]
    rule = {
        "rule_id": 1,
        "rule_set": "a",
        "kind": "not_empty",
        "column_name": "city",
        "policy": "skip",
    }
    data_dir = write_tables(
        tmp_path,
        contact_rows=clean_rows + noisy_rows + make_baseline_lines(3, 8, 50),
        deliveries=empty_deliveries,
        check_rules=[rule],
        feed_specs=[{"feed_id": 1, "rule_set": "a"}],
    )
    rules = {
        (row.feed_id, row.column_name, row.pattern): row
        for row in suggest_rules(spark, data_dir).collect()
    }

    assert rules[1, "email", None].policy == "stop" and (2, "email", None) not in rules
    assert rules[3, "email", None].policy == "skip"
    assert (1, "address", "&") in rules and (2, "address", "&") not in rules
    assert (1, "phone", None) not in rules
    assert (rules[1, "city", "@"].n_would_stop, rules[1, "city", "#"].n_would_stop) == (
        0,
        1,
    )
    assert [key for key, row in rules.items() if row.already_assigned] == [
        (1, "city", None)
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "answer"),
    [
        (learn_duplicate_pairs, "score"),
        (learn_headerless_columns, "predicted_name"),
        (learn_run_duration, "predicted_seconds"),
        (suggest_rules, "fail_share"),
    ],
)
def test_edge_case_tables_produce_valid_predictions_in_every_row(
    spark, request, tables, job, answer
):
    predictions = [
        value
        for (value,) in collect_sorted_rows(
            job(spark, request.getfixturevalue(tables)), answer
        )
    ]
    assert bool(predictions) == (tables == "awkward_dir")
    assert all(
        value in CONTACT_FIELDS or (isfinite(value) and value >= 0)
        for value in predictions
    )
