from fleetlake.session import checkpoint_root, local_path, work_dir


def test_work_dirs_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_local_path_strips_the_scheme():
    assert local_path("file:///tmp/a") == "/tmp/a"
    assert local_path("file:/tmp/a") == "/tmp/a"
    assert local_path("/tmp/a") == "/tmp/a"
