"""Resolve the records that span block boundaries in large CSV files, so that each block can be parsed independently.

A line either preserves the quote state, toggles it, or resets it to a fixed value. One aggregation summarizes this
per block, and a window over those few rows gives each block's initial state. Only records that span a boundary are
shuffled, at most one per block. The driver collects a few numbers for each affected block, which is less than
Spark's own block list holds.

The same pass chooses the line ending used to read each file. Either one yields the same records, but a large file
with no LF must not be read as a single line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from feedgate.functions.text import is_full_match
from feedgate.sources import csv_grammar, csv_witnesses
from feedgate.sources.csv_grammar import (
    FRAGMENT_TYPE,
    BlockParser,
    BlockBoundary,
    Dialect,
    Layout,
    map_blocks,
)
from feedgate.sources.scratch import checkpoint
from feedgate.sources.text_blocks import (
    FILE,
    LINE,
    SIZE,
    START,
    TextBlocks,
    file_id_filter,
    file_size_filter,
)

# A file with a longer line is retried with the other line ending.
LONGEST_USUAL_LINE = 16 * 2**20
# The driver samples the first bytes of at most this many files.
_FEW_FILES, _HEAD_BYTES = 64, 2**12

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(csv_grammar)
cloudpickle.register_pickle_by_value(csv_witnesses)


@dataclass(frozen=True)
class Lines:
    """The lines of CSV files, with boundary metadata for the blocks that depend on other blocks."""

    rows: DataFrame
    layout: Layout
    borders: Mapping[tuple[int, int], BlockBoundary]

    def cut(
        self,
        result_type: pa.StructType,
        get_results: Callable[[BlockParser], pa.StructArray],
    ) -> Column:
        """Return a generator column of each block's results. Partition filters are pushed past it to prune files."""
        layout, boundaries = self.layout, self.borders

        def parse_records(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            return map_blocks(batches, layout, boundaries, get_results)

        return F.inline(
            F.arrow_udf(parse_records, from_arrow_type(pa.list_(result_type)))(
                LINE, FILE, START
            )
        )


def read_lines(text: TextBlocks, layout: Layout) -> Lines:
    """Read all lines. Large files need an extra pass unless they are few, unsplit and share a detected line ending."""
    line_endings = map(_detect_line_ending, text.heads())
    default_ending = next(line_endings, "\n")
    small_file_bytes = min(text.block_bytes, LONGEST_USUAL_LINE)
    if not text.has_larger_than(small_file_bytes) or (
        text.n_files <= _FEW_FILES
        and not text.has_larger_than(text.block_bytes)
        and set(line_endings) <= {default_ending}
    ):
        return Lines(text.lines(default_ending), layout, {})
    line_dfs = []
    boundaries = {}
    is_large = file_size_filter(small_file_bytes)

    def add_files(
        file_filter: Column, line_ending: str, max_line_bytes: int | None
    ) -> dict[int, int]:
        """Add the files whose lines are all under ``max_line_bytes``. Return the bytes read per deferred file."""
        lines_df = text.lines(line_ending, file_filter & is_large, max_line_bytes)
        blocks_df = _resolve_block_boundaries(
            _summarize_blocks(lines_df, layout.dialect, text.block_bytes)
        )
        flagged_blocks = _with_gaps(
            blocks_df, text.sizes(file_filter & is_large) if max_line_bytes else None
        ).collect()
        deferred_files = {
            block.file: block.n_seen or 0 for block in flagged_blocks if block.has_gaps
        }
        boundary_blocks = [block for block in flagged_blocks if not block.has_gaps]
        for block in boundary_blocks:
            boundaries[block.file, block.start] = BlockBoundary(
                block.is_first, block.opened_at, block.hands_on
            )
        line_dfs.append(
            text.lines(line_ending, file_filter & ~file_id_filter(deferred_files))
        )
        if any(block.hands_on for block in boundary_blocks):
            line_dfs.append(
                _reassemble_split_records(
                    text, line_ending, layout, boundary_blocks, boundaries
                )
            )
        return deferred_files

    fallback_ending = "\r" if default_ending == "\n" else "\n"
    bytes_read = add_files(F.lit(True), default_ending, LONGEST_USUAL_LINE)
    fallback_bytes_read = (
        add_files(file_id_filter(bytes_read), fallback_ending, LONGEST_USUAL_LINE)
        if bytes_read
        else {}
    )
    # These files have a long line with either line ending, so use the one that read more bytes.
    best_endings = {
        file: fallback_ending if n_bytes > bytes_read[file] else default_ending
        for file, n_bytes in fallback_bytes_read.items()
    }
    for line_ending in set(best_endings.values()):
        add_files(
            file_id_filter(
                [file for file in best_endings if best_endings[file] == line_ending]
            ),
            line_ending,
            None,
        )
    return Lines(reduce(DataFrame.unionByName, line_dfs), layout, boundaries)


def _detect_line_ending(head: Callable[[int], bytes]) -> str:
    sample = head(_HEAD_BYTES)
    return "\r" if sample.count(b"\r") > 2 * sample.count(b"\n") else "\n"


def _summarize_blocks(
    lines_df: DataFrame, dialect: Dialect, block_bytes: int
) -> DataFrame:
    """Aggregate each block's last quote state reset (``sets``), if any, and the toggles after it (``turns``)."""
    text = F.col(LINE).cast("string")
    # A single-block file has no boundaries, so its quotes need no checking.
    needs_quote_check = (
        F.lit(dialect.multiline)
        & (F.col(SIZE) > block_bytes)
        & text.contains(dialect.quote)
    )
    continuation = F.concat(F.lit(dialect.quote), text)
    flagged_df = lines_df.select(
        F.col(FILE).alias("file"),
        F.col(START).alias("start"),
        F.length(LINE).alias("n_bytes"),
        (~F.substring(LINE, 1, 1).isin(b"\r", b"\n") | text.rlike(r"[^\r\n]")).alias(
            "is_filled"
        ),
        (needs_quote_check & ~is_full_match(text, dialect.closed)).alias("opens"),
        (~needs_quote_check | ~is_full_match(continuation, dialect.closed)).alias(
            "stays_open"
        ),
        F.when(needs_quote_check, continuation).alias("continued"),
    )
    ends_record = ~F.col("stays_open") | F.col("continued").rlike(
        rf"\A{dialect.record}"
    ).eqNullSafe(True)
    # Lines that affect the quote state are numbered consecutively. All those after the last reset toggle it.
    numbered_df = flagged_df.withColumn(
        "step",
        F.expr("if(opens OR NOT stays_open, monotonically_increasing_id(), NULL)"),
    )
    blocks_df = numbered_df.groupBy("file", "start").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.bool_or("is_filled").alias("is_filled"),
        F.bool_or(ends_record).alias("ends_record"),
        F.expr("max(if(opens = stays_open, 2 * step + int(opens), NULL)) AS setting"),
        F.max("step").alias("last_step"),
        F.count("step").alias("n_steps"),
    )
    return blocks_df.selectExpr(
        "*",
        "setting % 2 AS sets",
        "coalesce(last_step - setting div 2, n_steps) AS turns",
    )


def _resolve_block_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Compute each block's ``BlockBoundary`` fields and a record's bytes in intermediate blocks (``between``)."""
    file_window = Window.partitionBy("file").orderBy("start")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals_df = blocks_df.withColumns(
        {
            "all_turns": F.sum("turns").over(running_window),
            "all_bytes": F.sum("n_bytes").over(running_window),
        }
    )
    last_reset = F.last(F.expr("sets + turns - all_turns"), ignorenulls=True).over(
        running_window
    )
    end_state_df = totals_df.withColumn(
        "ends_inside", (F.zeroifnull(last_reset) + F.col("all_turns")) % 2 == 1
    )
    start_state_df = end_state_df.withColumn(
        "starts_inside", F.lag("ends_inside", default=False).over(file_window)
    )

    opening_candidate = F.expr(
        "if(NOT starts_inside OR ends_record, struct(start, all_bytes), NULL)"
    )
    opening_block = F.last(opening_candidate, ignorenulls=True).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return start_state_df.withColumn(
        "opener", F.when(F.col("starts_inside"), opening_block)
    ).select(
        "file",
        "start",
        (
            F.col("is_filled") & (F.count_if("is_filled").over(running_window) == 1)
        ).alias("is_first"),
        F.col("opener.start").alias("opened_at"),
        (F.col("ends_inside") & F.lead("start").over(file_window).isNotNull()).alias(
            "hands_on"
        ),
        F.expr(
            "if(ends_inside AND ends_record, 0, coalesce(all_bytes - n_bytes - opener.all_bytes, 0)) AS between"
        ),
        F.sum("n_bytes").over(Window.partitionBy("file")).alias("n_seen"),
        F.max("start").over(Window.partitionBy("file")).alias("last_start"),
    )


def _with_gaps(blocks_df: DataFrame, sizes: DataFrame | None) -> DataFrame:
    """Return the blocks that depend on other blocks, plus one ``has_gaps`` row per file with skipped lines."""
    if sizes is None:
        flagged_df = blocks_df.withColumn("has_gaps", F.lit(False))
    else:
        # Lines exclude the three-byte BOM, and a compressed file holds more text than its size on disk.
        is_fully_read = (
            f"n_seen + 3 >= {SIZE} AND (last_start = 0 OR n_seen <= {SIZE} + 1)"
        )
        joined_df = sizes.withColumnRenamed(FILE, "file").join(
            blocks_df, "file", "left"
        )
        flagged_df = joined_df.withColumn(
            "has_gaps", F.expr(f"({is_fully_read}) IS NOT TRUE")
        )
    needs_boundary = "opened_at IS NOT NULL OR hands_on OR is_first AND start > 0"
    return flagged_df.where(f"if(has_gaps, start <=> last_start, {needs_boundary})")


def _reassemble_split_records(
    text: TextBlocks,
    line_ending: str,
    layout: Layout,
    blocks: list,
    boundaries: Mapping,
) -> DataFrame:
    """Reassemble each record that spans a boundary into its own single-line block.

    The middle of an oversized record is dropped, so an unclosed quote cannot pull a whole file into one row.
    """
    selected_blocks = [
        block for block in blocks if block.between <= layout.dialect.max_record_bytes
    ]
    start_offsets = ", ".join(map(str, {block.start for block in selected_blocks}))
    lines_df = text.lines(
        line_ending, file_id_filter({block.file for block in selected_blocks})
    ).where(f"{START} IN ({start_offsets})")
    fragment_cols = Lines(lines_df, layout, boundaries).cut(
        FRAGMENT_TYPE, BlockParser.fragments
    )
    other_cols = F.struct(
        *[
            lines_df[name]
            for name in lines_df.columns
            if name not in (LINE, FILE, START)
        ]
    ).alias("others")
    fragments_df = lines_df.select(FILE, START, other_cols, fragment_cols)
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct(START, F.col("text").cast("string").alias("text")))
    )["text"]
    records_df = fragments_df.groupBy(
        F.xxhash64(FILE, "opened_at").alias(FILE), "others"
    ).agg(
        F.array_join(sorted_fragments, "").cast("binary").alias(LINE),
        F.expr(f"if(bool_or(is_header), 0L, 1L) AS {START}"),
    )
    return checkpoint(records_df.select(LINE, FILE, START, "others.*"))
