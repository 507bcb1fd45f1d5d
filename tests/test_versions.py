"""Tables that are replaced in one step."""

import pytest

from delaylens.sources.tables import read_optional_outputs, read_table, write_table
from delaylens.sources.versions import add_version, current_version


def test_a_stopped_write_leaves_the_old_table(spark, scratch_dir):
    path = f"{scratch_dir}/numbers.parquet"
    assert current_version(spark, path) is None
    write_table(spark.range(3), path)
    old = read_table(spark, path)

    def stopped(folder):
        spark.range(100).write.parquet(folder)
        raise InterruptedError("stopped before the end")

    with pytest.raises(InterruptedError):
        add_version(spark, path, stopped)
    assert read_table(spark, path).count() == 3
    write_table(read_table(spark, path).where("id > 0"), path)
    assert read_table(spark, path).count() == 2 and old.count() == 3


def test_many_versions_keep_their_order(spark, scratch_dir):
    for i in range(12):
        add_version(spark, scratch_dir, lambda folder, i=i: spark.range(i).write.parquet(folder))
    assert read_table(spark, scratch_dir).count() == 11


def test_earlier_outputs_are_found_where_present(spark, scratch_dir):
    write_table(spark.range(4), f"{scratch_dir}/a.parquet")
    spark.range(5).write.parquet(f"{scratch_dir}/b.parquet")
    found = read_optional_outputs(spark, scratch_dir, ["a", "b", "c"])
    assert {name: df.count() for name, df in found.items()} == {"a_previous": 4, "b_previous": 5}
