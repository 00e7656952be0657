"""The shared working folder comes from the session."""

from crashscope.session import checkpoint_root, fresh_dir


def test_checkpoint_root_uses_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root + "/x-")


def test_the_launcher_chooses_the_master(spark):
    from crashscope.session import build_session

    assert build_session().conf.get("spark.master") == spark.conf.get("spark.master")
