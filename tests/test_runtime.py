from __future__ import annotations

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from halfstar.runtime import (
    CHECKPOINT_SETTING,
    IterationMaterializer,
    run_concurrently,
    holding,
    materialize,
    materialize_columnar,
    materialize_sequentially,
    path_exists,
    get_shared_folder,
    store_and_clean_up,
)
from halfstar.sources.outputs import OutputFolder


def session_without_a_checkpoint_folder(master):
    session = MagicMock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_temporary_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert checkpoint_dir in OutputFolder(spark).root
    assert all(
        checkpoint_dir in path
        for path in materialize_columnar(spark.range(3)).inputFiles()
    )
    checkpoint = (
        materialize(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
    )
    assert checkpoint_dir in checkpoint.get()


def test_cleanup_deletes_only_superseded_temporary_tables(spark):
    existing = materialize_columnar(spark.range(3))
    intermediates = []
    materializer = IterationMaterializer()

    def build():
        intermediates.append(materialize_columnar(existing))
        return intermediates[0]

    first = store_and_clean_up(build, materializer.store)
    second = materializer.store(first)
    exists = [
        path_exists(spark, df.inputFiles()[0])
        for df in (existing, intermediates[0], first, second)
    ]
    assert exists == [True, False, False, True] and second.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session_without_a_checkpoint_folder("yarn"))


def test_local_mode_creates_default_checkpoint_dir():
    session = session_without_a_checkpoint_folder("local[2]")
    get_shared_folder(session)
    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)


@pytest.mark.parametrize("own_value", [None, "7"])
def test_overlapping_config_overrides_restore_original_value(spark, own_value):
    session = spark.newSession()
    config_key = "spark.sql.files.maxRecordsPerFile"
    if own_value:
        session.conf.set(config_key, own_value)
    with ExitStack() as stack:
        with holding(session, config_key, 5):
            stack.enter_context(holding(session, config_key, 5))
        assert session.conf.get(config_key) == "5"
    assert session.conf.get(config_key, None) == own_value


def test_materialize_sequentially_combines_dataframes_into_one_table(spark):
    assert (
        materialize_sequentially(
            spark, map(spark.range, (2, 0, 3)), "id BIGINT"
        ).count()
        == 5
    )
    assert materialize_sequentially(spark, [], "id BIGINT").collect() == []
