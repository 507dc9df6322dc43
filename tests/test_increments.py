"""Tables written in increments: newest wins, unfinished increments are ignored."""

import os

from facturo.sources.increments import read_increments, write_increment


def test_an_unfinished_increment_changes_nothing(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    first = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int")
    assert read_increments(spark, path, first.schema, ("k",)).count() == 0
    write_increment(first, path, 0)
    write_increment(spark.createDataFrame([("a", 2), (None, 2)], first.schema), path, 1)

    def rows():
        return {tuple(r) for r in read_increments(spark, path, first.schema, ("k",)).collect()}

    assert rows() == {("a", 2), ("b", 1), (None, 2)}
    os.remove(f"{path}/increment-1/_SUCCESS")
    assert rows() == {("a", 1), ("b", 1), (None, 1)}
    write_increment(first.limit(0), path, 1)
    assert rows() == {("a", 1), ("b", 1), (None, 1)}
