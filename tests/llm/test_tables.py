"""Joins with groups of very different size."""

from __future__ import annotations

import pytest

from crosspanel.llm import tables


@pytest.mark.parametrize("share", [1, 4, 1000])
def test_large_and_small_groups_join_alike(spark, monkeypatch, share):
    monkeypatch.setattr(tables, "LARGE_SHARE", share)
    keys = ["a"] * 60 + ["b"] * 3 + ["c", None, "unlisted"]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    groups = spark.createDataFrame([("a", 60, "A"), ("b", 3, None), ("c", 1, "C")], "key string, n long, name string")
    got = tables.join_groups(rows, groups, ["key"], "n")
    assert sorted((r.id, r.key or "", r.name) for r in got.collect()) == [
        (k, key or "", {"a": "A", "c": "C"}.get(key)) for k, key in enumerate(keys)
    ]
    assert tables.join_groups(rows, groups.limit(0), ["key"], "n").count() == len(keys)
