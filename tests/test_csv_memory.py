"""Test reading and schema inference, in a separate Spark session, on CSV files that together nearly fill the heap."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import feedgate

FILE_BYTES = 120 * 2**20
READ_SCRIPT = """
import sys
from feedgate import FileSource, get_session

spark = get_session("local[4]", {"spark.driver.memory": "700m", "spark.sql.shuffle.partitions": "4"})
rows = FileSource(sys.argv[1], "csv", infer_types=True).read(spark)
print(rows.schema.simpleString(), *rows.selectExpr("sum(id)", "sum(length(note))").first())
"""


def test_memory_usage_does_not_grow_with_file_size(tmp_path):
    n_rows = n_chars = 0
    for i, (line_end, separator) in enumerate(
        [("\n", " "), ("\n", "\n"), ("\r\n", "\r\n"), ("\r", " "), ("\r", "\r")]
    ):
        note = separator.join(["word, " * 20] * 3)
        record = f'1,"{note}"{line_end}'
        rows_in_file = FILE_BYTES // len(record)
        (tmp_path / f"{i}.csv").write_bytes(
            f"id,note{line_end}{record * rows_in_file}".encode()
        )
        n_rows = n_rows + rows_in_file
        n_chars = n_chars + rows_in_file * len(note)
    root = Path(feedgate.__file__).parents[1]
    result = subprocess.run(
        [sys.executable, "-c", READ_SCRIPT, tmp_path],
        cwd=root,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert (
        result.stdout.strip() == f"struct<id:int,note:string> {n_rows} {n_chars}"
    ), result.stderr[-2000:]
