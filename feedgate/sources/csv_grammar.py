"""The CSV record grammar, and the parser that applies it to the lines of one block within a task.

A record ends at LF, CR LF or CR outside quotes, and empty lines are skipped. A quote is special only at the start of
a field, so ``5" disk`` is plain text. A quoted field preserves every character, including line breaks, and ends at a
delimiter or the end of the record. Whether a line is inside a quoted field depends on the preceding lines. No built-in
function carries that state across rows without a shuffle, so the parser works on Arrow batches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

MALFORMED = "Malformed CSV"
MAX_RECORD_BYTES = 64 * 2**20
# Arrow's parser can miss a delimiter or quote directly after a NUL, so NULs are escaped before parsing.
_NUL_ESCAPES = (("\x80", "\x80\x81"), ("\0", "\x80\x82"))

PARSE_ERROR_TYPE = pa.struct({"problem": pa.string(), "record": pa.string()})
FINDING_TYPE = pa.struct(
    [*PARSE_ERROR_TYPE, ("is_fatal", pa.bool_()), ("n_records", pa.int64())]
)
FRAGMENT_TYPE = pa.struct(
    {"opened_at": pa.int64(), "text": pa.binary(), "is_header": pa.bool_()}
)

HEADER_MISMATCH = "the header differs from the columns"
FIELD_COUNT_MISMATCH = "too few or too many fields"
TEXT_AFTER_QUOTE = "text follows a closing quote; check the escape setting"
UNCLOSED_QUOTE = "a quote is not closed"
RECORD_TOO_LONG = "the record is longer than max_record_bytes"

_ASCII_COMPATIBLE_ENCODING = re.compile(
    r"utf-?8|us-ascii|latin1|iso-8859-\d+|(windows-|cp)125\d", re.IGNORECASE
)
_MAX_PREVIEW_BYTES = 2**16


@dataclass(frozen=True)
class Dialect:
    """CSV format settings and the regex patterns derived from them, which are valid in both Java and Python.

    Inside quotes, a quote is doubled or preceded by ``escape``, which also escapes itself and is otherwise literal.
    If ``multiline`` is false, fields cannot span lines.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str = '"'
    multiline: bool = True
    max_record_bytes: int = MAX_RECORD_BYTES
    encoding: str = "utf-8"

    @property
    def is_supported(self) -> bool:
        """Whether delimiter, quote and escape are single ASCII characters whose bytes the encoding never reuses."""
        special_chars = (self.delimiter, self.quote, self.escape)
        are_single_bytes = all(
            len(char) == 1 and char.isascii() and char not in "\0\r\n"
            for char in special_chars
        )
        return are_single_bytes and bool(
            _ASCII_COMPATIBLE_ENCODING.fullmatch(self.encoding)
        )

    @property
    def quoted(self) -> str:
        """Pattern for a quoted field. The opening quote must be at the start of the field."""
        quote = _regex_escape(self.quote)
        escape = _regex_escape(self.escape)
        line_breaks = "" if self.multiline else r"\r\n"
        if quote == escape:
            plain = f"[^{quote}{line_breaks}]*+"
            escaped = quote + quote
        else:
            plain = f"[^{quote}{escape}{line_breaks}]*+"
            escaped = f"(?:{quote}{quote}|{escape}[{quote}{escape}]?+)"
        return (
            f"{quote}(?<![^{self._borders}]{quote}){plain}(?:{escaped}{plain})*+{quote}"
        )

    @property
    def record(self) -> str:
        """Pattern for one record, valid or malformed, up to its line ending."""
        token = (
            rf"(?:[^{_regex_escape(self.quote)}\r\n]++|{self.quoted}|{self._bare})"
            if self.multiline
            else r"[^\r\n]"
        )
        return rf"{token}++(?=[\r\n])"

    @property
    def closed(self) -> str:
        """Pattern for text with no unclosed quoted field."""
        return self._text_around(self.quoted)

    @property
    def sound(self) -> str:
        """Like ``closed``, but every closing quote must also end its field."""
        return self._text_around(f"{self.quoted}(?=[{self._borders}])")

    @property
    def _borders(self) -> str:
        return rf"{_regex_escape(self.delimiter)}\r\n"

    @property
    def _bare(self) -> str:
        return f"(?<=[^{self._borders}]){_regex_escape(self.quote)}"

    def _text_around(self, field_pattern: str) -> str:
        plain = f"[^{_regex_escape(self.quote)}]*+"
        return f"{plain}(?:(?:{field_pattern}|{self._bare}){plain})*+"

    def confines(self, problem: str) -> bool:
        """Return whether ``problem`` is recoverable: the record's end is known and other records are unaffected."""
        return problem in (
            FIELD_COUNT_MISMATCH,
            TEXT_AFTER_QUOTE if self.multiline else UNCLOSED_QUOTE,
        )

    def decoded(self, text: bytes) -> str:
        """Decode ``text``, replacing invalid bytes with U+FFFD."""
        return text.decode(self.encoding, "replace")

    def with_doubled_quotes(self, records: bytes) -> bytes:
        """Rewrite valid records to use doubled quotes instead of an escape character."""
        quote = self.quote.encode()
        escape = self.escape.encode()
        if escape == quote or escape not in records:
            return records

        def normalize_escapes(match: re.Match) -> bytes:
            return escape.join(
                part.replace(escape + quote, quote * 2)
                for part in match[0].split(escape * 2)
            )

        return re.sub(self.quoted.encode(), normalize_escapes, records)

    def column_names(self, header: bytes) -> list[str]:
        """Derive column names from a header as Spark does: empty or duplicate names get a positional suffix."""
        text = self.decoded(self.with_doubled_quotes(header))
        delimiter = _regex_escape(self.delimiter)
        fields = re.findall(
            f"(?:({self.quoted})|([^{delimiter}]*)){delimiter}", text + self.delimiter
        )
        names = [
            quoted[1:-1].replace(self.quote * 2, self.quote) or unquoted
            for quoted, unquoted in fields
        ]
        counts = Counter(name.lower() for name in names)
        indexed_names = enumerate(names)
        return [
            f"_c{i}" if not name else f"{name}{i}" if counts[name.lower()] > 1 else name
            for i, name in indexed_names
        ]


@dataclass(frozen=True)
class Layout:
    """The column ``names``, whether each file has a header, and which values are read as null."""

    dialect: Dialect
    names: tuple[str, ...]
    header: bool
    null_text: str = ""
    keep_empty_text: bool = False

    @property
    def fields(self) -> pa.StructType:
        """The Arrow type of a parsed record, with fields named by position."""
        return pa.struct({f"_{i}": pa.string() for i in range(len(self.names))})


class BlockBoundary(NamedTuple):
    """The context that a block needs from the other blocks of its file.

    If a record continues into this block, ``opened_at`` is the start offset of the block where it began. ``hands_on``
    means that a record still open at the end of this block continues in the following blocks.
    """

    is_first: bool
    opened_at: int | None = None
    hands_on: bool = False


class BlockParser:
    """Parses the lines of a block batch by batch, buffering only the incomplete record.

    Records that span a block boundary are excluded. Their ``fragments`` are reassembled separately.
    """

    def __init__(self, layout: Layout, start: int, boundary: BlockBoundary):
        self._layout = layout
        self._dialect = layout.dialect
        self._start = start
        self._border = boundary
        self._record, self._sound = (
            re.compile(pattern.encode())
            for pattern in (self._dialect.record, self._dialect.sound)
        )
        self._is_inside = self._is_foreign = boundary.opened_at is not None
        self._awaits_header = layout.header and boundary.is_first
        self._open = bytearray()
        self._records = b""
        self._faults = []
        self._fragments = []

    def take(self, text: bytes, is_last: bool) -> None:
        """Parse the next batch of lines. The other methods report on the records that this batch completed."""
        self._faults, self._fragments = [], []
        self._records = self._sound_records(self._after_header(self._completed(text)))
        if is_last and self._is_inside:
            if self._is_foreign or self._border.hands_on:
                self._hand_over()
            else:
                self._reject(UNCLOSED_QUOTE, self._open)

    def rows(self) -> pa.StructArray:
        """Return the parsed records. Any parse error fails the task, so that no row is lost or misaligned."""
        rows = self.sound_rows()
        if self._faults:
            raise ValueError(f"{MALFORMED}: {self._faults[0][0]}")
        return rows

    def sifted_rows(self) -> pa.StructArray:
        """Return the parsed records, dropping those with recoverable errors. Other errors still fail the task."""
        rows = self.sound_rows()
        if fatal_errors := [
            problem
            for problem, _ in self._faults
            if not self._dialect.confines(problem)
        ]:
            raise ValueError(f"{MALFORMED}: {fatal_errors[0]}")
        return rows

    def sound_rows(self) -> pa.StructArray:
        """Parse the valid records into fields."""
        layout, dialect = self._layout, self._dialect
        names = [field.name for field in layout.fields]
        text = dialect.with_doubled_quotes(self._records)
        if dialect.encoding != "utf-8" or not _is_utf8(text):
            text = dialect.decoded(text).encode()
        escapes = _NUL_ESCAPES if b"\0" in text else ()
        null_text = layout.null_text
        for plain, escaped in escapes:
            text = text.replace(plain.encode(), escaped.encode())
            null_text = null_text.replace(plain, escaped)

        def unescape_nuls(value: str | pa.Array, replace: Callable) -> str | pa.Array:
            for plain, escaped in reversed(escapes):
                value = replace(value, escaped, plain)
            return value

        def handle_invalid_row(row: csv.InvalidRow) -> str:
            self._faults.append(
                (FIELD_COUNT_MISMATCH, unescape_nuls(row.text, str.replace))
            )
            return "skip"

        table = csv.read_csv(
            # Prepend a newline so that the first character is not mistaken for a BOM.
            pa.BufferReader(b"\n" + text),
            csv.ReadOptions(
                column_names=names, use_threads=False, block_size=2**31 - 1
            ),
            csv.ParseOptions(
                delimiter=dialect.delimiter,
                quote_char=dialect.quote,
                newlines_in_values=True,
                invalid_row_handler=handle_invalid_row,
            ),
            csv.ConvertOptions(
                column_types=dict.fromkeys(names, pa.string()),
                check_utf8=False,
                null_values=list({"", null_text}),
                strings_can_be_null=True,
                quoted_strings_can_be_null=not layout.keep_empty_text,
            ),
        )
        columns = [
            unescape_nuls(_combine_chunks(values), pc.replace_substring)
            for values in table.columns
        ]
        return pa.StructArray.from_arrays(columns, names)

    def faults(self) -> pa.StructArray:
        """Return the error and text of each malformed record. The text is truncated for fatal errors."""
        self.sound_rows()
        return pa.array(self._as_delivered(), PARSE_ERROR_TYPE)

    def findings(self) -> pa.StructArray:
        """Return one row per parse error, plus a row with a null ``problem`` that counts the valid records."""
        n_valid = len(self.sound_rows())
        errors = [
            (problem, text, not self._dialect.confines(problem), 1)
            for problem, text in self._as_delivered()
        ]
        return pa.array([*errors, (None, None, False, n_valid)], FINDING_TYPE)

    def fragments(self) -> pa.StructArray:
        """Return this block's fragments of the records that span its boundaries."""
        return pa.array(self._fragments, FRAGMENT_TYPE)

    def _as_delivered(self) -> list[tuple[str, str]]:
        """Return the errors with original escapes restored, since field counts are checked after quotes are doubled."""
        dialect = self._dialect
        originals = {
            text: []
            for problem, text in self._faults
            if problem == FIELD_COUNT_MISMATCH
        }
        if not originals or dialect.escape == dialect.quote:
            return self._faults
        for record in reversed(self._record.findall(self._records)):
            originals.get(
                dialect.decoded(dialect.with_doubled_quotes(record)), []
            ).append(dialect.decoded(record))
        return [
            (
                problem,
                originals[text].pop() if problem == FIELD_COUNT_MISMATCH else text,
            )
            for problem, text in self._faults
        ]

    def _completed(self, text: bytes) -> bytes:
        """Return ``text`` from the start of its first record owned by this block; empty while a record stays open."""
        if not self._is_inside:
            return text
        remainder = self._record.match(self._dialect.quote.encode() + text)
        if remainder is None:
            if len(self._open) <= self._dialect.max_record_bytes:
                self._open += text
            return b""
        self._open += text[: remainder.end()]
        if self._is_foreign:
            self._hand_over()
        text, self._open = bytes(self._open) + text[remainder.end() :], bytearray()
        self._is_inside = self._is_foreign = False
        return text

    def _hand_over(self) -> None:
        opened_at = self._border.opened_at if self._is_foreign else self._start
        self._fragments.append((opened_at, bytes(self._open), self._awaits_header))
        self._open.clear()

    def _after_header(self, text: bytes) -> bytes:
        header = (
            self._record.match(text := text.lstrip(b"\r\n"))
            if self._awaits_header
            else None
        )
        if header is None:
            return text
        self._awaits_header = False
        if [*map(str.lower, self._dialect.column_names(header[0]))] != [
            *map(str.lower, self._layout.names)
        ]:
            self._reject(HEADER_MISMATCH, header[0])
        return text[header.end() :]

    def _sound_records(self, text: bytes) -> bytes:
        """Return the well-formed records. Scans quote to quote, locating record boundaries only when a match stops."""
        parts, pos = [], 0
        while (stop := self._sound.match(text, pos).end()) < len(text):
            start = (
                re.compile(rf"(?:[\r\n]|{self._dialect.record})*+".encode())
                .match(text, pos, stop)
                .end()
            )
            parts.append(text[pos:start])
            if malformed := self._record.match(text, start):
                self._reject(
                    TEXT_AFTER_QUOTE if self._dialect.multiline else UNCLOSED_QUOTE,
                    malformed[0],
                )
                pos = malformed.end()
            else:
                self._open, self._is_inside, pos = (
                    bytearray(text[start:]),
                    True,
                    len(text),
                )
        return self._without_long_records(b"".join([*parts, text[pos:]]))

    def _without_long_records(self, text: bytes) -> bytes:
        def reject_if_too_long(record: re.Match) -> bytes:
            if len(record[0]) <= self._dialect.max_record_bytes:
                return record[0]
            self._reject(RECORD_TOO_LONG, record[0])
            return b""

        return (
            self._record.sub(reject_if_too_long, text)
            if len(text) > self._dialect.max_record_bytes
            else text
        )

    def _reject(self, problem: str, record: bytes) -> None:
        dialect = self._dialect
        if dialect.confines(problem) and len(record) > dialect.max_record_bytes:
            problem = RECORD_TOO_LONG
        self._faults.append(
            (
                problem,
                dialect.decoded(
                    record if dialect.confines(problem) else record[:_MAX_PREVIEW_BYTES]
                ),
            )
        )


def map_blocks(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    layout: Layout,
    boundaries: Mapping[tuple[int, int], BlockBoundary],
    get_results: Callable[[BlockParser], pa.StructArray],
) -> Iterator[pa.ListArray]:
    """Parse batches of ``(line, file, block start)`` and yield each block's results, distributed across its lines."""
    parser = None
    for (lines, files, starts), next_batch in pairwise(chain(batches, [None])):
        keys = np.column_stack([files.to_numpy(), starts.to_numpy()])
        key_changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        next_key = next_batch and (next_batch[1][0].as_py(), next_batch[2][0].as_py())
        results, offsets = [], [np.zeros(1, np.int64)]
        for begin, end in pairwise([0, *key_changes.tolist(), len(lines)]):
            _, start = key = tuple(keys[begin].tolist())
            parser = parser or BlockParser(
                layout, start, boundaries.get(key, BlockBoundary(start == 0))
            )
            is_last = end < len(lines) or next_key != key
            parser.take(_concat_bytes(lines[begin:end]), is_last)
            results.append(get_results(parser))
            offsets.append(
                offsets[-1][-1]
                + np.arange(1, end - begin + 1) * len(results[-1]) // (end - begin)
            )
            parser = None if is_last else parser
        yield pa.ListArray.from_arrays(
            np.concatenate(offsets).astype(np.int32),
            _combine_chunks(pa.chunked_array(results)),
        )


def _regex_escape(char: str) -> str:
    return rf"\x{ord(char):02x}"


def _combine_chunks(values: pa.ChunkedArray) -> pa.Array:
    return values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()


def _concat_bytes(lines: pa.Array) -> bytes:
    """Concatenate ``lines`` by slicing the Arrow data buffer, which stores the values contiguously."""
    lines = lines if lines.type == pa.binary() else lines.cast(pa.binary())
    _, offsets, values = lines.buffers()
    begin, end = np.frombuffer(offsets, np.int32)[
        [lines.offset, lines.offset + len(lines)]
    ].tolist()
    return values[begin:end].to_pybytes()


def _is_utf8(text: bytes) -> bool:
    """Return whether ``text`` is valid UTF-8, using Arrow to avoid a copy."""
    offsets = pa.py_buffer(np.array([0, len(text)], np.int32))
    try:
        pa.Array.from_buffers(
            pa.string(), 1, [None, offsets, pa.py_buffer(text)]
        ).validate(full=True)
    except pa.ArrowInvalid:
        return False
    return True
