"""Misspelt names and touching shapes against brute force."""

from __future__ import annotations

import itertools
import random
import re
import struct

import numpy as np
import pytest

from crosspanel.operators.names import closest_names
from crosspanel.operators import shapes as shapes_module
from crosspanel.operators.shapes import polygons, touch, touch_many, touching_shapes


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, left = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (x != y)))
    return row[-1]


def reduced(name: str) -> str:
    name = re.sub(r"(?<![^\W_])the(?![^\W_])", "", name.lower())
    return "".join(c for c in name if c.isalpha() or c.isdecimal())


def test_closest_names_equal_brute_force(spark):
    rnd = random.Random(1)
    syllables = ["Ka", "ré", "re", "ri", "The ", "the", " & ", "Än", "lo", "nd", "字", "٣", "-", "  "]
    make = lambda: "".join(rnd.choices(syllables, k=rnd.randrange(1, 6)))
    listed = [make() for _ in range(120)] + ["", "The", "the-", "Long " * 12 + "name"]
    asked = [make() for _ in range(120)] + ["", " the ", "?!", "a", "b2", "THE  KA", "Long " * 12 + "nme", None]
    df = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    got = {tuple(r) for r in closest_names(df(asked + asked[:9]), df(listed + listed[:9]), 2).collect()}
    want = set()
    for name in set(asked):
        form = reduced(name or "")
        found = [(edits(form, reduced(other)), other) for other in set(listed) if reduced(other)] if form else []
        near = min(found, default=(9, None))[0]
        want |= {(name, other, d) for d, other in found if d == near <= 2} or {(name, None, None)}
    assert got == want and sum(r[2] == 1 for r in got) > 5


def test_index_of_shortened_names_is_not_broadcast(spark):
    names = spark.range(3).selectExpr("string(id) as name")
    plan = closest_names(names, names)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def wkb(*rings, order: str = "<") -> bytes:
    """A polygon with the given rings."""
    out = struct.pack(order + "BII", order == "<", 3, len(rings))
    return out + b"".join(struct.pack(f"{order}I{2 * len(r)}d", len(r), *itertools.chain(*r)) for r in rings)


def many(*parts: bytes) -> bytes:
    return struct.pack("<BII", 1, 6, len(parts)) + b"".join(parts)


def box(x, y, size=1.0, height=None):
    top = y + (size if height is None else height)
    return [(x, y), (x + size, y), (x + size, top), (x, top), (x, y)]


SHAPES = {
    "unit": wkb(box(0, 0)),
    "corner": wkb(box(1, 1)),
    "edge": wkb(box(1, 0.25, 1, 0.5), order=">"),
    "apart": wkb(box(1.0000000001, -3)),
    "frame": wkb(box(10, 10, 10), box(12, 12, 6)[::-1]),
    "in hole": wkb(box(13, 13, 2)),
    "at hole": wkb(box(17, 13, 1)),
    "inside": wkb(box(10.5, 10.5, 0.5)),
    "islands": many(wkb(box(-50, 0)), wkb(box(14, 14, 0.5))),
    "world": wkb(box(-180, 40, 360, 20)),
    "north": wkb(box(100, 59)),
    "empty": struct.pack("<BII", 1, 3, 0),
    "cut": wkb(box(0, 0))[:-3],
    "open": wkb(box(0, 0)[:-1]),
    "infinite": wkb([(0, 0), (1, 0), (1, float("inf")), (0, 0)]),
    "point": struct.pack("<BIdd", 1, 1, 0.5, 0.5),
    "none": None,
}
TOUCHING = {
    ("corner", "unit"), ("edge", "unit"), ("at hole", "frame"), ("frame", "inside"), ("in hole", "islands"), ("north", "world"),
}


def test_touching_shapes(spark):
    rows = [*SHAPES.items(), ("unit", SHAPES["unit"]), ("unit", wkb(box(0, 0)[::-1]))]
    df = spark.createDataFrame(rows, "id string, geometry binary").selectExpr("*", "1 as level", "2 as cell")
    assert sorted(map(tuple, touching_shapes(df).collect())) == sorted(tuple(sorted(p)) for p in TOUCHING)
    assert touching_shapes(df.limit(0)).collect() == []


@pytest.mark.parametrize("comparisons", [3, 200, 1 << 20])
def test_many_pairs_at_once_give_what_single_ones_give(monkeypatch, comparisons):
    monkeypatch.setattr(shapes_module, "COMPARISONS", comparisons)
    sound = [p for p in map(polygons, SHAPES.values()) if p]
    one, two = np.array(list(itertools.product(range(len(sound)), repeat=2))).T
    assert touch_many(sound, one, two).tolist() == [touch(sound[a], sound[b]) for a, b in zip(one, two)]


def test_pairs_of_shapes_are_compared_where_they_are_found(spark):
    """No shuffle carries the outlines of both shapes of every pair."""
    df = spark.createDataFrame([*SHAPES.items()], "id string, geometry binary")
    plan = touching_shapes(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow _compare" in plan and "Join" in plan
    assert "Aggregate" not in plan.partition("MapInArrow _compare")[2].partition("Join")[0]


def test_grid_finds_what_comparing_all_pairs_finds(spark):
    rnd = np.random.RandomState(2)
    rows = []
    for k in range(150):
        size = 2.0 ** rnd.randint(-4, 5)
        turn = np.sort(rnd.uniform(0, 2 * np.pi, 7))
        ring = np.round(rnd.uniform(-40, 40, 2) + size * np.stack([np.cos(turn), np.sin(turn)], axis=1), 1)
        rows.append((f"s{k:03}", wkb([*map(tuple, ring), tuple(ring[0])])))
    shapes = {name: polygons(geometry) for name, geometry in rows}
    want = [(a, b) for a, b in itertools.combinations(sorted(shapes), 2) if touch(shapes[a], shapes[b])]
    got = sorted(map(tuple, touching_shapes(spark.createDataFrame(rows, "id string, geometry binary")).collect()))
    assert got == want and len(want) > 50


@pytest.mark.parametrize("shift", [0.0, 1e-13, -1e-13])
def test_rounding_does_not_decide(shift):
    """The ends of a slanted line and a point near its middle, where rounding errors are larger than the gap."""
    line = polygons(wkb([(0.1, 0.1), (0.7, 0.7), (0.9, -5.0), (0.1, 0.1)]))
    point = (0.3, 0.3 + shift)
    spike = polygons(wkb([point, (0.0, 5.0), (-1.0, 5.0), point]))
    assert touch(line, spike) == (shift <= 0)
