"""Tests that pre-filtering rows that cannot match preserves join results and reduces shuffle volume."""

from __future__ import annotations

import pytest

from feedgate import FileSource, FileTarget, Forbid, Load, run_load
from feedgate.operators.joins import lookup_join, sparse_lookup_join
from tests.events import EventLogReader
from tests.tables import collect_sorted_rows


def test_dropping_failed_groups_shuffles_only_their_rows(large_data_spark, tmp_path):
    city_expr = "if(id = 7, '@', md5(string(id))) AS city"
    df = large_data_spark.range(200_000).selectExpr(
        "id div 1000 AS delivery_id", city_expr
    )
    df.write.parquet(str(tmp_path / "in"))
    source = FileSource(str(tmp_path / "in"))
    target = FileTarget(str(tmp_path / "out"))
    event_log = EventLogReader(large_data_spark)
    result = run_load(
        large_data_spark,
        Load("groups", source, target, [Forbid("city", "@")], judge_by=["delivery_id"]),
    )
    assert (result.rows_written, result.groups_stopped) == (199_000, 1)
    assert 1000 <= event_log.shuffled_rows() < 5000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_join_matches_lookup_join(large_data_spark, how):
    df = large_data_spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 5, nullif(id, 1)) AS key"
    )
    lookup_df = large_data_spark.range(0, 3000, 5).selectExpr(
        "id AS key", "-id AS value"
    )
    assert collect_sorted_rows(
        sparse_lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(lookup_join(df, lookup_df, ["key"], how))
