"""Tests that intermediates are stored in the shared folder and that each scope cleans up only its own."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rostersift.sources.tables import Warehouse
from rostersift.workspace import (
    SHARED_FOLDER_SETTING,
    frees_steps,
    materialize,
    materialize_with_metrics,
    release_intermediates,
    get_shared_folder,
    temporary_results,
)
from tests.support import StoppedError


def test_materialize_writes_to_configured_shared_folder(spark):
    df, metrics = materialize_with_metrics(spark.range(5), total=F.sum("id"))
    assert metrics == {"total": 10}
    assert all(
        path.startswith(f"file://{spark.conf.get(SHARED_FOLDER_SETTING)}/")
        for path in df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={"spark.master": master}, sparkContext=context)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session)


def test_scope_cleans_up_only_its_own_intermediates_on_failure(spark, warehouse):
    outer_df = materialize(spark.range(2))
    table = warehouse.table("kept")
    with pytest.raises(StoppedError), temporary_results():
        scoped_df = materialize(spark.range(3))
        table.replace(scoped_df)
        raise StoppedError
    assert not any(
        Path(path.removeprefix("file://")).exists() for path in scoped_df.inputFiles()
    )
    assert (outer_df.count(), table.count()) == (2, 3)


def is_stored(rows):
    return all(
        Path(path.removeprefix("file://")).exists() for path in rows.inputFiles()
    )


def test_job_retains_only_outputs_and_result_dependencies(spark):
    artifacts = {}

    @frees_steps
    def run_job(input_df):
        artifacts.update(
            spent=materialize(input_df), output=Warehouse(spark).table("report")
        )
        artifacts.update(
            read=materialize(artifacts["spent"]), in_subquery=materialize(input_df)
        )
        artifacts["output"].replace(input_df)
        release_intermediates(input_df)
        return artifacts["read"].select(
            artifacts["in_subquery"].agg(F.max("id")).scalar()
        )

    with temporary_results():
        input_df = materialize(spark.range(2))
        assert run_job(input_df).collect() == [(1,), (1,)]
        report_df = artifacts["output"].read()
        assert (
            is_stored(input_df)
            and is_stored(report_df)
            and not is_stored(artifacts["spent"])
        )
    assert not any(
        map(
            is_stored,
            (input_df, report_df, artifacts["read"], artifacts["in_subquery"]),
        )
    )
