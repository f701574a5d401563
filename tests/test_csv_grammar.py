"""Test that the CSV parser matches Python's ``csv.reader`` regardless of batch boundaries."""

from __future__ import annotations

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgate.sources.csv_grammar import BlockParser, BlockBoundary, Dialect, Layout

TEXTS = st.lists(
    st.sampled_from(["a", "é", ",", ",", '"', '"', "\n", "\r", "\\", " "]), max_size=14
).map("".join)


def read(
    text: str,
    dialect: Dialect,
    line_end: bytes = b"\n",
    batch_lines: int = 1,
    n_fields: int = 2,
) -> list[list]:
    parser = BlockParser(
        Layout(dialect, tuple("abc"[:n_fields]), header=False),
        0,
        BlockBoundary(is_first=True),
    )
    lines = [line + line_end for line in text.encode().split(line_end)]
    rows = []
    for start in range(0, len(lines), batch_lines):
        parser.take(
            b"".join(lines[start : start + batch_lines]),
            start + batch_lines >= len(lines),
        )
        rows += [
            [value or "" for value in row.values()] for row in parser.rows().to_pylist()
        ]
    return rows


@settings(max_examples=1500, deadline=None)
@given(TEXTS, st.sampled_from([b"\n", b"\r"]), st.integers(1, 3), st.integers(1, 3))
def test_parser_matches_strict_csv_reader(text, line_end, batch_lines, n_fields):
    try:
        expected = [
            row for row in csv.reader(io.StringIO(text, newline=""), strict=True) if row
        ]
    except csv.Error:
        expected = [[]]
    if all(len(row) == n_fields for row in expected):
        assert read(text, Dialect(), line_end, batch_lines, n_fields) == expected
    else:
        with pytest.raises(ValueError, match="Malformed CSV"):
            read(text, Dialect(), line_end, batch_lines, n_fields)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(TEXTS, min_size=2, max_size=2), max_size=4), st.integers(1, 3))
def test_backslashes_escape_only_inside_quotes(rows, batch_lines):
    def format_field(value: str) -> str:
        return (
            '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
            if set(value) & set(',"\r\n')
            else value
        )

    text = "".join(",".join(map(format_field, row)) + "\n" for row in rows)
    assert read(text, Dialect(escape="\\"), batch_lines=batch_lines) == rows


def test_backslash_before_non_escapable_character_is_literal():
    assert read('"c:\\dir, \\new",x\n', Dialect(escape="\\")) == [
        ["c:\\dir, \\new", "x"]
    ]


def test_preserves_nul_characters_and_byte_order_marks_in_long_fields():
    rows = [
        ["\ufeff" + "a" * (20 + n % 9) + "\0", "b" * (20 + n % 7) + "\0,\0"]
        for n in range(60_000)
    ]
    text = "".join(f'{first},"{second}"\n' for first, second in rows)
    assert read(text, Dialect(), batch_lines=50_000) == rows


def test_preserves_control_characters_next_to_nul_in_valid_and_malformed_rows():
    # Synthetic, deliberately corrupted text.
    values = ["\x80\x82\0", "\0\x80\x81\x80"]
    parser = BlockParser(
        Layout(Dialect(), ("a", "b"), header=False, null_text="\0"),
        0,
        BlockBoundary(is_first=True),
    )
    parser.take(f"{values[0]},{values[1]}\n\0,x\n{values[0]}\n".encode(), True)
    assert [error["record"] for error in parser.faults().to_pylist()] == values[:1]
    assert [list(row.values()) for row in parser.sound_rows().to_pylist()] == [
        values,
        [None, "x"],
    ]
