"""Incrementally load lines that previous runs have not processed."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import STANDARD_RULES, with_full_name
from feedgate.functions.times import utc_literal
from feedgate.operators.joins import sparse_lookup_join
from feedgate.operators.rules import is_clean
from feedgate.sources import filesystem
from feedgate.sources.files import FileTarget
from feedgate.sources.scratch import Snapshot, snapshot
from feedgate.sources.tables import LINE_KEY, SCHEMAS

_TIME_FORMAT = "%Y%m%dT%H%M%S.%f"
_SOURCE_FILE_COLUMN = "_source_file"


@dataclass(frozen=True)
class Checkpoint:
    """The latest increment number and its high watermark.

    Increments up to ``increment`` cover all lines received before ``until`` (UTC) in the files processed so far.
    """

    increment: int = 0
    until: datetime | None = None


@dataclass(frozen=True)
class IncrementalLoad:
    """Appends valid lines to ``folder/target``, one partition per increment, and stores checkpoints alongside it.

    Each run loads the lines received since the last watermark. It also loads late-arriving lines from new files,
    skipping any that are already loaded; earlier increments are read only for this deduplication. A run writes
    its increment and then commits its checkpoint. If it crashes in between, the next run overwrites the same
    partition, so no data is lost or duplicated.
    """

    spark: SparkSession
    folder: str

    def run(
        self, lines_df: DataFrame, run_no: int, until: datetime | None = None
    ) -> None:
        """Load new lines from the file-backed ``lines_df``, optionally limited to those received before ``until``.

        This is a no-op if there are no new lines or files.
        """
        if checkpoint := self.write_increment(lines_df, run_no, until):
            self.save(checkpoint)

    def write_increment(
        self, lines_df: DataFrame, run_no: int, until: datetime | None = None
    ) -> Checkpoint | None:
        """Write the next increment and return the checkpoint to commit, or None if there is no new data."""
        last_checkpoint = self.progress()
        received_at = F.col("received_at")
        file_metadata = F.struct(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        lines_df = lines_df.withColumn(
            _SOURCE_FILE_COLUMN, F.to_json(file_metadata, {"timeZone": "UTC"})
        )
        processed_files_df = self._saved(
            "files", f"{_SOURCE_FILE_COLUMN} string", last_checkpoint
        )
        new_files = snapshot(
            lines_df.select(_SOURCE_FILE_COLUMN)
            .distinct()
            .join(processed_files_df, _SOURCE_FILE_COLUMN, "left_anti")
        )

        recent_df = (
            lines_df.filter(received_at >= utc_literal(str(last_checkpoint.until)))
            if last_checkpoint.until
            else lines_df
        )
        in_range_df = (
            recent_df.filter(received_at < utc_literal(str(until)))
            if until
            else recent_df
        )
        max_received_at = in_range_df.agg(F.max(received_at)).first()[0]
        if max_received_at is None and not (last_checkpoint.until and new_files.n_rows):
            return None
        watermark = (
            last_checkpoint.until
            if max_received_at is None
            else until or max_received_at + timedelta(microseconds=1)
        )
        next_checkpoint = Checkpoint(last_checkpoint.increment + 1, watermark)

        increment_df = recent_df.filter(
            received_at < utc_literal(str(next_checkpoint.until))
        )
        if last_checkpoint.until and new_files.n_rows:
            increment_df = increment_df.unionByName(
                self._late_lines(lines_df, new_files, last_checkpoint)
            )
        valid_df = (
            increment_df.filter(is_clean(STANDARD_RULES))
            .drop(_SOURCE_FILE_COLUMN)
            .distinct()
        )
        self._write(
            "target",
            next_checkpoint,
            with_full_name(valid_df.withColumn("run_no", F.lit(run_no))),
        )
        self._write("files", next_checkpoint, new_files.rows)
        return next_checkpoint

    def save(self, checkpoint: Checkpoint) -> None:
        """Commit the checkpoint to complete a run. Renaming a staging folder prevents partial checkpoints."""
        staging_uri = filesystem.join_uri(
            self.folder, "progress", f"_draft-{uuid.uuid4().hex}"
        )
        filesystem.touch(
            self.spark,
            filesystem.join_uri(staging_uri, checkpoint.until.strftime(_TIME_FORMAT)),
        )
        filesystem.rename(
            self.spark,
            staging_uri,
            filesystem.join_uri(self.folder, "progress", str(checkpoint.increment)),
        )

    def progress(self) -> Checkpoint:
        checkpoints_uri = filesystem.join_uri(self.folder, "progress")
        if not (increment := filesystem.last_number(self.spark, checkpoints_uri)):
            return Checkpoint()
        (until,) = filesystem.list_names(
            self.spark, filesystem.join_uri(checkpoints_uri, str(increment))
        )
        return Checkpoint(increment, datetime.strptime(until, _TIME_FORMAT))

    def read(self) -> DataFrame:
        """Read the lines from all committed increments."""
        return self._saved(
            "target",
            f"{SCHEMAS['contact_rows']}, run_no int, FULLNAME string",
            self.progress(),
        )

    def _late_lines(
        self, lines_df: DataFrame, new_files: Snapshot, checkpoint: Checkpoint
    ) -> DataFrame:
        before_watermark_df = lines_df.filter(
            F.col("received_at") < utc_literal(str(checkpoint.until))
        )
        late_lines = snapshot(
            sparse_lookup_join(
                before_watermark_df, new_files, [_SOURCE_FILE_COLUMN], "left_semi"
            ),
            first=F.min("received_at"),
        )
        if not late_lines.n_rows:
            return late_lines.rows
        # Duplicates share the same received_at, so older row groups in the target can be skipped.
        loaded_keys_df = (
            self.read()
            .filter(
                F.col("received_at") >= utc_literal(str(late_lines.metrics["first"]))
            )
            .select(*LINE_KEY)
        )
        duplicate_keys_df = sparse_lookup_join(
            loaded_keys_df,
            late_lines.rows.select(*LINE_KEY).distinct(),
            LINE_KEY,
            "left_semi",
        )
        return late_lines.rows.join(duplicate_keys_df, list(LINE_KEY), "left_anti")

    def _write(self, table: str, checkpoint: Checkpoint, df: DataFrame) -> None:
        folder = filesystem.join_uri(
            self.folder, table, f"increment={checkpoint.increment}"
        )
        FileTarget(folder, mode="overwrite").write(df)

    def _saved(self, table: str, schema: str, checkpoint: Checkpoint) -> DataFrame:
        folders = (
            [filesystem.join_uri(self.folder, table)] if checkpoint.increment else []
        )
        df = self.spark.read.schema(f"{schema}, increment int").parquet(*folders)
        return df.filter(F.col("increment") <= checkpoint.increment).drop("increment")
