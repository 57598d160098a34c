"""The shared work folder comes from the session, and each run gets a new one."""

from __future__ import annotations

from classfund.session import RECOMMENDED_CONF, ensure_checkpoint_dir, fresh_dir, materialize, work_root


def test_work_folders_are_new_and_under_the_checkpoint_setting(spark):
    root = work_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    first, second = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert first != second and first.startswith(root + "/job-") and second.startswith(root + "/job-")


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    ensure_checkpoint_dir(spark)
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    kept = materialize(df)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, df.collect()))
    assert "Aggregate" not in kept._jdf.queryExecution().analyzed().toString()


def test_recommended_settings_keep_the_ui_off_and_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
