import os

import pytest

from lathe import runtime


def test_fresh_folders_are_new_and_below_the_work_root(spark):
    a, b = runtime.fresh_dir(spark, "x"), runtime.fresh_dir(spark, "x")
    assert a != b and a.startswith(runtime.work_root(spark))
    assert not runtime.path_exists(spark, a)


def test_existing_output_is_refused(spark, scratch):
    with pytest.raises(FileExistsError):
        runtime.require_new_output(spark, scratch)
    runtime.require_new_output(spark, os.path.join(scratch, "new"))


def test_file_count_and_per_file_side(spark, scratch):
    for i in range(3):
        open(os.path.join(scratch, f"f{i}"), "w").write("x")
    assert runtime.file_count(spark, scratch) == 3
    side = spark.createDataFrame([("f0", 1)], "f string, n int")
    marked = runtime.per_file_side(spark, scratch, side)
    joined = spark.createDataFrame([("f0",), ("f1",)], "f string").join(marked, "f")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
