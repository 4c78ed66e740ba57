"""Tests for the peak disk usage of multi-step jobs."""

from pathlib import Path
from threading import current_thread, main_thread

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparing import rows_of
from wordloom.plans.scratch import materialize, store, tidy_step


@pytest.fixture
def checkpoints(monkeypatch):
    """Return a function that lists the columns of each of the test's checkpoints still on disk."""
    columns_by_path = {}
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        if current_thread() is main_thread():
            uri = (
                checkpointed_df._jdf.queryExecution()
                .logical()
                .rdd()
                .getCheckpointFile()
                .get()
            )
            columns_by_path[Path(uri.removeprefix("file:"))] = df.columns
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    return lambda: [
        columns for path, columns in columns_by_path.items() if path.exists()
    ]


def test_step_cleans_up_only_its_own_temp_tables(spark, checkpoints):
    upstream_df = materialize(spark.range(3))
    with tidy_step() as step:
        temp_df = store(materialize(upstream_df.selectExpr("id + 1 AS n")))
        files = [Path(name.removeprefix("file://")) for name in temp_df.inputFiles()]
        result_df = step.keep(temp_df)
    assert files and not any(map(Path.exists, files)) and checkpoints() == [["id"]]
    assert rows_of(result_df) == [(1,), (2,), (3,)]
