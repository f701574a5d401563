"""Reduce CSV column values, within a task, to the representative samples needed for schema inference.

Spark's inference tries one parser after another on every value. Most values match one of a few common patterns, and
all values that match the same pattern are inferred as the same type, so one sample per pattern is enough.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import zip_longest

import pyarrow as pa
import pyarrow.compute as pc

from feedgate.sources.csv_grammar import BlockParser

TYPE_SAMPLE = pa.struct({"record": pa.string()})

# One text value makes the whole column a string, but a leading F, I, N or T may start false, Inf, NaN or true.
_LETTER = "[A-EGHJ-MO-SU-Za-eghj-mo-su-z\u00c0-\u05ff\u3040-\u9fff]"
_UNAMBIGUOUS_TEXT = f"(?s:{_LETTER}.*|[A-Za-z]{{2,}}[ ,.@_-]+[A-Za-z].*)"
_DATE = r"(?:19|2\d)\d\d-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_INT = r"-?1?\d{1,9}"
_BIGINT = r"-?(?:[3-9]\d{9}|[1-9]\d{10,17}|[1-8]\d{18})"
_DOUBLE = r"-?\d+\.\d+"
COMMON_VALUE_PATTERNS = (
    _UNAMBIGUOUS_TEXT,
    _INT,
    _BIGINT,
    _DOUBLE,
    f"{_DATE}[T ]{_TIME}",
    _DATE,
)


def witnesses(block: BlockParser, spellings: Sequence[str]) -> pa.StructArray:
    """Return a few standard CSV records that yield the same inferred schema as all valid records in the batch."""
    samples = [
        _sample_column_values(values, spellings)
        for values in block.sound_rows().flatten()
    ]
    columns = [
        ['"' + value.replace('"', '""') + '"' for value in values] for values in samples
    ]
    return pa.array(
        [(",".join(row),) for row in zip_longest(*columns, fillvalue="")], TYPE_SAMPLE
    )


def _sample_column_values(values: pa.Array, spellings: Sequence[str]) -> list[str]:
    """Return one value per matching pattern in ``spellings``, plus every distinct value that matches none."""
    samples = []
    unmatched = values.drop_null().unique()
    first_value = unmatched[0].as_py() if len(unmatched) else ""
    for pattern in sorted(
        spellings, key=lambda pattern: not re.fullmatch(pattern, first_value)
    ):
        is_match = pc.match_substring_regex(unmatched, f"^(?:{pattern})$")
        if is_match.true_count:
            samples.append(unmatched.filter(is_match)[0].as_py())
            unmatched = unmatched.filter(pc.invert(is_match))
            if pattern == _UNAMBIGUOUS_TEXT or not len(unmatched):
                return samples
    return samples + unmatched.to_pylist()
