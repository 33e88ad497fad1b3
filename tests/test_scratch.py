"""Tests for the lifecycle of scratch tables and broadcast variables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from costloom.concurrency import run_concurrently
from costloom.sources.scratch import broadcast, materialize, measures, scope


def check_tables_exist(*dfs):
    return [Path(urlparse(df.inputFiles()[0]).path).exists() for df in dfs]


def test_scope_releases_resources_across_threads_and_passes_kept_tables_to_parent(
    spark,
):
    existing_df = materialize(spark.range(1))
    with scope():
        with scope() as inner_scope:
            kept_df, temp_df = run_concurrently(
                spark, *[lambda: materialize(spark.range(2))] * 2
            )
            bc = broadcast(spark, "value")
            inner_scope.keep(kept_df)
            inner_scope.keep(existing_df)
        assert (
            check_tables_exist(existing_df, kept_df, temp_df) == [True, True, False]
            and not bc._jbroadcast.isValid()
        )
    assert check_tables_exist(existing_df, kept_df) == [True, False]


def test_scope_releases_tables_on_exception(spark):
    with pytest.raises(LookupError), scope():
        df = materialize(spark.range(1))
        raise LookupError
    assert check_tables_exist(df) == [False]


@pytest.mark.parametrize(("size", "highest"), [(0, None), (5, 4)])
def test_materialize_collects_metrics_during_write(spark, size, highest):
    df = materialize(spark.range(size).distinct(), highest=F.max("id"))
    assert measures(df) == {"rows": size, "highest": highest}
