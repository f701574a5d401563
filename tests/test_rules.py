"""Tests for rule ordering, row limits, and stop conditions."""

from __future__ import annotations

import pytest

from feedgate import Cast, Concat, FileSource, Forbid, InvalidLoad, NotEmpty
from feedgate.contacts import STOP_SKIP_RULES
from feedgate.operators import gate
from feedgate.operators.transforms import cap, drop_nulls, filter_by_regex
from tests.tables import collect_sorted_rows

# Synthetic contacts: row 4 has a quoted empty first name and row 5 a whitespace-only one.
CONTACTS_CSV = """id,first_name,last_name,company_name,address,city
1,Ada,Stone,"Stone, Ltd",1 Elm St,Dover
2,,Reed,bad@firm,2 Elm St,Dover
3,Bo,,Acme,3 Elm St,Salem
4,"",Hale,Acme,4 Elm St,Salem
5," ",Moss,,5 Elm St,Troy
6,Cy,Nash,Acme,Elm & Oak,Troy
7,Di,Orr,Acme,7 Elm St,Zone #9
8,Ed,Pike,ops@firm,8 Elm St,York
"""
PATTERN_RULES = STOP_SKIP_RULES[2:]


@pytest.fixture(scope="module")
def contacts(spark, tmp_path_factory):
    csv_path = tmp_path_factory.mktemp("rules") / "contacts.csv"
    csv_path.write_text(CONTACTS_CSV)
    return FileSource(str(csv_path), "csv").read(spark)


def ids(df) -> str:
    return "".join(row[0] for row in collect_sorted_rows(df, "id"))


@pytest.mark.parametrize(
    ("not_empty", "left", "failed_column"),
    [
        ([], "12345678", "company_name"),
        ([NotEmpty("first_name")], "135678", "company_name"),
        ([NotEmpty("first_name"), NotEmpty("last_name")], "15678", "company_name"),
        ([NotEmpty("first_name", cap=3), NotEmpty("last_name", cap=3)], "15", None),
        ([NotEmpty("last_name", cap=3), NotEmpty("first_name", cap=3)], "1", None),
        (
            [NotEmpty("first_name", cap=4), NotEmpty("last_name", cap=4)],
            "156",
            "address",
        ),
        ([NotEmpty("first_name", cap=5), NotEmpty("last_name")], "1567", "city"),
    ],
)
def test_rules_apply_to_remaining_rows_without_replacing_dropped_rows(
    contacts, not_empty, left, failed_column
):
    filtered_df, result = gate.apply_rules(
        contacts, [*not_empty, *PATTERN_RULES], order_by=["id"]
    )
    assert ids(filtered_df) == left
    assert (result.n_rows, result.n_kept) == (8, len(left))
    assert (result.failed_rule and result.failed_rule.column) == failed_column


def test_pattern_rule_before_not_empty_rule_checks_unfiltered_rows(contacts):
    _, pattern_first = gate.apply_rules(
        contacts, [Forbid("company_name", "@"), NotEmpty("first_name")]
    )
    _, pattern_last = gate.apply_rules(
        contacts, [NotEmpty("first_name"), Forbid("company_name", "@")]
    )
    assert (pattern_first.n_violations, pattern_last.n_violations) == (2, 1)


@pytest.mark.parametrize(
    ("condition", "stops"), [("true", False), ("id IN (2, 4)", True), ("false", True)]
)
def test_stop_policy_fails_only_when_no_rows_remain(contacts, condition, stops):
    df = contacts.filter(condition)
    assert gate.apply_rules(df, [NotEmpty("first_name", "stop")])[1].passed is not stops
    assert gate.apply_rules(df, [NotEmpty("first_name", "skip")])[1].passed


def test_empty_table_passes_pattern_rules(contacts):
    assert gate.apply_rules(contacts.limit(0), PATTERN_RULES)[1].passed


def test_unordered_cap_validates_the_returned_rows(contacts):
    filtered_df, result = gate.apply_rules(
        contacts.repartition(4), [NotEmpty("id", cap=2), Forbid("city", "Dover|Troy")]
    )
    assert filtered_df.count() == 2
    assert (
        result.n_violations
        == filter_by_regex(filtered_df, "city", "Dover|Troy").count()
    )


def test_groups_are_validated_independently(contacts):
    results_df = gate.validate_groups(contacts, STOP_SKIP_RULES, ["city"])
    assert collect_sorted_rows(results_df) == [
        ("Dover", 2, 1, None, 0),
        ("Salem", 2, 0, None, 0),
        ("Troy", 2, 2, 4, 1),
        ("York", 1, 1, 2, 1),
        ("Zone #9", 1, 1, 3, 1),
    ]
    assert ids(gate.filter_valid_rows(contacts, STOP_SKIP_RULES, ["city"])) == "1"


def test_filters(contacts):
    assert ids(drop_nulls(contacts, "company_name")) == "1234678"
    assert ids(filter_by_regex(contacts, "company_name", "^A|Ltd$")) == "13467"
    assert ids(filter_by_regex(contacts, "company_name", "acme")) == ""
    assert ids(cap(contacts, 2, ["last_name"])) == "34"


def test_concat_uses_no_separator_and_propagates_nulls(contacts):
    full_name_df = contacts.transform(Concat("FULLNAME", ["first_name", "last_name"]))
    assert full_name_df.columns[-1] == "FULLNAME"
    assert collect_sorted_rows(full_name_df, "id", "FULLNAME")[:5] == [
        ("1", "AdaStone"),
        ("2", None),
        ("3", None),
        ("4", None),
        ("5", " Moss"),
    ]


def test_cast_preserves_column_order_and_returns_null_for_invalid_values(either_spark):
    df = either_spark.sql("SELECT '7' AS `a.b`, 'x' AS c, 'y' AS d").transform(
        Cast(["a.b", "c"], "int")
    )
    assert df.columns == ["a.b", "c", "d"]
    assert collect_sorted_rows(df) == [(7, None, "y")]


@pytest.mark.parametrize(
    "settings", [{"policy": "halt"}, {"cap": 0}, {"cap": "5"}, {"cap": True}]
)
def test_rejects_invalid_rule_settings(settings):
    with pytest.raises(InvalidLoad):
        NotEmpty("first_name", **settings)
