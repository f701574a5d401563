"""Tests that compare sketch-based and sampled estimates with exact counts."""

from __future__ import annotations

from collections import Counter
from math import sqrt
from random import Random

import pytest

from feedgate.quality.profiling import approx_distinct_contacts, frequent_values
from feedgate.quality.rule_reports import review_sample, sampled_violation_rates
from tests.tables import make_line, collect_sorted_rows, write_tables

N_LINES = 60_000


@pytest.fixture(scope="module")
def lines() -> list[dict]:
    """Generate contact rows with more distinct emails than a sketch can track.

    Email frequencies fall on both sides of the sketch's threshold, and invalid cities occur only in the last rows.
    """
    rng = Random(0)
    repeated_emails = [
        "",
        " ",
        None,
        "Common@x.example",
        *[f"rare{n}@x.example" for n in range(40)],
    ]
    weights = [100, 5, 100, 300, *range(1, 41)]
    return [
        make_line(
            n // 50,
            n % 50,
            feed_id=1 if n % 3 == 0 else 2 + n % 200,
            contact_id=None if n % 200 == 5 else rng.randrange(40_000),
            email=(
                rng.choices(repeated_emails, weights)[0]
                if rng.random() < 0.15
                else f"{n}@x.example"
            ),
            first_name=None if rng.random() < 0.05 else "Ada",
            city="a@b" if n > 0.9 * N_LINES else None,
        )
        for n in range(N_LINES)
    ]


@pytest.fixture(scope="module")
def data_dir(lines, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("estimates"), contact_rows=lines)


def test_distinct_counts_are_within_five_percent(spark, data_dir, lines):
    groups = {None: lines}
    for row in lines:
        groups.setdefault(row["feed_id"], []).append(row)
    estimates = approx_distinct_contacts(spark, data_dir).collect()
    assert {(row.level, row.feed_id) for row in estimates} == {
        ("feed" if key else "all", key) for key in groups
    }
    for row in estimates:
        group_lines = groups[row.feed_id]
        assert row.n_rows == len(group_lines)
        for estimate, column in (
            (row.approx_contacts, "contact_id"),
            (row.approx_emails, "email"),
        ):
            assert estimate == pytest.approx(
                len({line[column] for line in group_lines} - {None}), rel=0.05
            )


def test_empty_string_counts_as_distinct_value(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        contact_rows=[
            make_line(1, 2, email=""),
            make_line(1, 3, email=" "),
            make_line(1, 4),
        ],
    )
    assert collect_sorted_rows(approx_distinct_contacts(spark, tables_dir)) == [
        ("all", None, 3, 0, 2),
        ("feed", 1, 3, 0, 2),
    ]


def test_frequent_values_satisfy_frequency_and_error_bounds(spark, data_dir, lines):
    counts = Counter(row["email"] for row in lines if row["email"] is not None)
    n = counts.total()
    frequent_df = frequent_values(spark, data_dir)
    emails = {
        row.value: row for row in frequent_df.filter("column_name = 'email'").collect()
    }
    assert {value for value, count in counts.items() if count >= 0.002 * n} <= set(
        emails
    )
    for value, row in emails.items():
        assert counts[value] >= 0.001 * n
        assert abs(row.approx_count - counts[value]) <= 0.001 * n
        assert row.n_values == n
    assert collect_sorted_rows(frequent_df.select("column_name").distinct()) == [
        ("city",),
        ("email",),
    ]


def test_sampled_rates_are_within_tolerance_and_deterministic(spark, data_dir, lines):
    exact_rates = {
        "first_name_null": sum(row["first_name"] is None for row in lines) / N_LINES,
        "city_at": sum(row["city"] is not None for row in lines) / N_LINES,
    }
    rates = collect_sorted_rows(sampled_violation_rates(spark, data_dir))
    assert len(rates) == 5 and rates == collect_sorted_rows(
        sampled_violation_rates(spark, data_dir)
    )
    for rule_name, sample_rows, rate in rates:
        exact_rate = exact_rates.get(rule_name, 0)
        assert 9_000 <= sample_rows <= 11_000
        assert abs(rate - exact_rate) <= 5 * sqrt(
            exact_rate * (1 - exact_rate) / sample_rows
        )


def test_small_table_is_not_sampled(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        contact_rows=[
            make_line(1, 2),
            make_line(1, 3, city="a@b"),
            make_line(1, 3, city="a@b"),
        ],
    )
    assert ("city_at", 3, pytest.approx(2 / 3)) in collect_sorted_rows(
        sampled_violation_rates(spark, tables_dir)
    )


def test_review_sample_is_uniform_and_ignores_row_order_and_duplicates(spark, tmp_path):
    rejected = [
        make_line(feed, n, feed_id=feed, last_name=None, city="a@b")
        for feed in range(300)
        for n in range(10)
    ]
    others = [make_line(500, 2, feed_id=0), make_line(500, 3, feed_id=0, address="a@b")]
    sample = collect_sorted_rows(
        review_sample(
            spark, write_tables(tmp_path / "a", contact_rows=rejected + others)
        )
    )
    reordered = [*others, *rejected[::-1], *rejected[::10] * 3]
    assert (
        collect_sorted_rows(
            review_sample(spark, write_tables(tmp_path / "b", contact_rows=reordered))
        )
        == sample
    )

    assert sample[0] == (0, "address_at", 1, 1, 500, 3)
    assert [row[:5] for row in sample[1:]] == [
        (feed, "last_name_null", n, 10, feed)
        for feed in range(300)
        for n in range(1, 6)
    ]
    assert len({row[4:] for row in sample}) == len(sample)
    assert all(
        110 < count < 190 for count in Counter(row[5] for row in sample[1:]).values()
    )


def test_estimates_handle_empty_table(spark, empty_dir):
    for job in (approx_distinct_contacts, frequent_values, review_sample):
        assert job(spark, empty_dir).count() == 0
    assert (
        collect_sorted_rows(
            sampled_violation_rates(spark, empty_dir), "sample_rows", "rate"
        )
        == [(0, None)] * 5
    )
