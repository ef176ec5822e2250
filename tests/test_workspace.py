"""Tests that a workspace stores a job's intermediate tables and cleans up only its own folder."""

import pytest

from wristflow.operators import sizing
from wristflow.sources.storage import exists, materialize
from wristflow.sources.workspace import Workspace


def test_cleanup_after_failure_removes_folder_and_keeps_results(spark):
    with pytest.raises(KeyError), Workspace(spark, "test") as workspace:
        result_df = materialize(workspace.save(spark.range(5)).rows, "test")
        assert exists(spark, workspace.folder)
        raise KeyError
    assert not exists(spark, workspace.folder)
    assert result_df.count() == 5


@pytest.mark.parametrize("bound, is_broadcast", [(5, True), (4, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, settings, monkeypatch, bound, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizing, "MAX_BROADCAST_KEYS", bound)
    with Workspace(spark, "test") as workspace:
        joined_df = spark.range(9).join(workspace.save(spark.range(5)).lookup(), "id")
        assert (
            "Broadcast" in joined_df._jdf.queryExecution().sparkPlan().toString()
        ) == is_broadcast
        assert joined_df.count() == 5
