"""The shared folder comes from the session; work folders are fresh below it."""

from rivulet.session import new_work_folder, shared_folder, table_path


def test_shared_folder_is_the_configured_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_folder(spark) == configured.rstrip("/")
    first, second = new_work_folder(spark, "job"), new_work_folder(spark, "job")
    assert first != second and first.startswith(configured.rstrip("/") + "/rivulet-work/job-")


def test_table_paths():
    assert table_path("s3a://bucket/exports/", "event_logs") == "s3a://bucket/exports/event_logs.parquet"
