"""Jobs place their folders under the session's shared checkpoint folder."""

from logtide.session import fresh_dir, shared_dir


def test_fresh_dirs_are_unique_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/job-") and b.startswith(root + "/job-")
