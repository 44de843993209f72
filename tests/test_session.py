from rsvpflow.session import checkpoint_root, new_work_dir


def test_work_folders_live_under_the_sessions_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first.startswith(root.rstrip("/") + "/job-") and first != second
