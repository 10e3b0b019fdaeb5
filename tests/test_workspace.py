"""Where jobs write: fresh folders under the session's shared checkpoint folder."""

from formatbench.workspace import new_run_dir, shared_root


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/formatbench/job-") and second.startswith(f"{root}/formatbench/job-")
    assert spark.sparkContext.getCheckpointDir() is not None
