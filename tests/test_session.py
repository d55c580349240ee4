"""Tests for session helpers, which must not rely on node-local resources on a cluster."""

from unittest.mock import Mock

import pytest

from tillbook.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    get_checkpoint_dir,
    with_settings,
)


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    """Return a mock cluster session with no checkpoint directory set yet."""
    session = Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"})
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_cluster_session({}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)


def test_setting_is_restored_only_after_last_overlapping_context_exits(spark):
    first, second = (with_settings(spark, {"made.up": "held"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("made.up") == "held"
    assert spark.conf.get("made.up", None) is None
