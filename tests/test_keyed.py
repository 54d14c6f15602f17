"""Keyed tables against a dictionary that gets the same batches."""

import random

import pytest

from kpiforge.sources import keyed
from kpiforge.sources.keyed import merge_into, read_groups, read_keyed

SCHEMA = "id long, grp string, n int"


def test_random_merges_and_removals(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "COMPACT_AFTER", 3)
    rng, path, expected = random.Random(4), str(tmp_path / "t"), {}
    assert read_keyed(spark, path, spark.createDataFrame([], SCHEMA).schema).count() == 0
    for n in range(8):
        batch = {i: (i, rng.choice(["a", "b", None]), n) for i in rng.sample([*range(12), None], 5)}
        gone = [i for i in rng.sample(range(12), 3) if i not in batch]
        rows = spark.createDataFrame([*batch.values(), *batch.values()], SCHEMA)
        removed = spark.createDataFrame([(i,) for i in gone], "id long")
        for _ in range(1 + n % 2):  # a batch that is applied again changes nothing
            merge_into(spark, path, rows, ["id"], bucket_by=["grp"], gone=removed)
        expected = {i: r for i, r in (expected | batch).items() if i not in gone}
        assert sorted(map(tuple, read_keyed(spark, path).collect()), key=str) == sorted(expected.values(), key=str)
    found = read_groups(spark, path, None, spark.createDataFrame([("a",), ("x",)], "grp string"), ["grp"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted((r for r in expected.values() if r[1] == "a"), key=str)
    assert (tmp_path / "t" / "base=3" / "rows").exists()


def test_groups_of_several_rows_are_replaced_whole(spark, tmp_path):
    path = str(tmp_path / "t")
    for rows in ([(1, "a", 1), (2, "a", 1), (3, "b", 1)], [(4, "a", 2)]):
        merge_into(spark, path, spark.createDataFrame(rows, SCHEMA), ["grp"], replace_groups=True)
    assert sorted(map(tuple, read_keyed(spark, path).collect())) == [(3, "b", 1), (4, "a", 2)]
    with pytest.raises(ValueError):
        read_groups(spark, path, None, spark.createDataFrame([(1,)], "id long"), ["id"])


def test_a_stop_before_a_base_is_complete_loses_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "COMPACT_AFTER", 2)
    path, start = str(tmp_path / "t"), keyed._start_base

    def stop(spark, path, number, *columns):
        if number:
            raise KeyboardInterrupt
        return start(spark, path, number, *columns)

    merge_into(spark, path, spark.createDataFrame([(1, "a", 1), (2, "a", 1)], SCHEMA), ["id"])
    monkeypatch.setattr(keyed, "_start_base", stop)
    batch = spark.createDataFrame([(2, "b", 2), (3, "b", 2)], SCHEMA)
    with pytest.raises(KeyboardInterrupt):
        merge_into(spark, path, batch, ["id"])
    monkeypatch.setattr(keyed, "_start_base", start)
    expected = [(1, "a", 1), (2, "b", 2), (3, "b", 2)]
    assert sorted(map(tuple, read_keyed(spark, path).collect())) == expected
    merge_into(spark, path, batch, ["id"])
    assert sorted(map(tuple, read_keyed(spark, path).collect())) == expected
