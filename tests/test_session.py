"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from patronage.session import DEFAULT_CONF, fresh_path, work_root


def test_work_root_is_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_path(spark, "job"), fresh_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_recommended_settings_keep_the_ui_off_and_adaptive_on():
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
