"""Shapes that touch: a spatial join over well-known binary polygons.

Shapes are put into the cells of a grid that their bounding boxes overlap, and
shapes that share a cell and whose boxes meet are compared exactly.  Rounding
never decides: where a double-precision result is too close to zero, its sign is
worked out with fractions.
"""

from __future__ import annotations

import struct
import sys
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLYGON, MULTIPOLYGON = 3, 6

#: Pairs of segments that a task compares at a time.
COMPARISONS = 1 << 20


def polygons(wkb: bytes | None) -> list[list[np.ndarray]] | None:
    """The rings of each polygon as arrays of points, or None for anything but sound polygons.

    Coordinates must be finite, and a ring has at least four points, of which
    the last is the first.
    """

    def read(at: int, kinds: tuple[int, ...]):
        order = {0: ">", 1: "<"}[wkb[at]]
        kind, count = struct.unpack_from(order + "II", wkb, at + 1)
        if kind not in kinds:
            raise ValueError(f"not a polygon: {kind}")
        at, out = at + 9, []
        for _ in range(count):
            if kind == MULTIPOLYGON:
                found, at = read(at, (POLYGON,))
                out += found
                continue
            (size,) = struct.unpack_from(order + "I", wkb, at)
            ring = np.frombuffer(wkb, order + "f8", 2 * size, at + 4).astype(np.float64).reshape(-1, 2)
            at += 4 + 16 * size
            if size < 4 or not np.isfinite(ring).all() or (ring[0] != ring[-1]).any():
                raise ValueError("broken ring")
            out.append(ring)
        return (out if kind == MULTIPOLYGON else [out] if out else []), at

    try:
        return read(0, (POLYGON, MULTIPOLYGON))[0] or None
    except (ValueError, KeyError, IndexError, TypeError, struct.error):
        return None


def _both(held: np.ndarray) -> np.ndarray:
    """Whether something holds for both coordinates."""
    return held[..., 0] & held[..., 1]


def turn(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """1, 0 or -1 as the way from a over b to c turns left, goes straight or turns right; exact."""
    a, b, c = np.broadcast_arrays(a, b, c)
    with np.errstate(over="ignore", invalid="ignore"):
        left = (b[..., 0] - a[..., 0]) * (c[..., 1] - a[..., 1])
        right = (b[..., 1] - a[..., 1]) * (c[..., 0] - a[..., 0])
        clear = np.abs(left - right) > 1e-15 * (np.abs(left) + np.abs(right)) + 1e-300
        out = np.where(clear, np.sign(left - right), 0).astype(np.int8)
        # Straight for sure: c is b, or both terms have a factor of zero (c is a, or all lie on an axis).
        same = a == b, a == c, b == c
        straight = _both(same[2]) | ((same[0][..., 0] | same[1][..., 1]) & (same[0][..., 1] | same[1][..., 0]))
    # The rounding error is below four units in the last place of the terms (or of the smallest numbers).
    for at in np.argwhere(~clear & ~straight):
        (ax, ay), (bx, by), (cx, cy) = ([Fraction(float(v)) for v in p[tuple(at)]] for p in (a, b, c))
        exact = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
        out[tuple(at)] = (exact > 0) - (exact < 0)
    return out


def _segments(shape: list[list[np.ndarray]]) -> np.ndarray:
    """All segments of all rings: start and end points."""
    return np.concatenate([np.stack([ring[:-1], ring[1:]], axis=1) for polygon in shape for ring in polygon])


def _cross(one: np.ndarray, two: np.ndarray) -> bool:
    """Whether a segment of one set has a point in common with one of the other."""
    low_one, high_one, low_two, high_two = one.min(axis=1), one.max(axis=1), two.min(axis=1), two.max(axis=1)
    one_near = ((low_one <= high_two.max(axis=0)) & (high_one >= low_two.min(axis=0))).all(axis=1)
    for at in np.flatnonzero(one_near):
        near = two[((low_one[at] <= high_two) & (high_one[at] >= low_two)).all(axis=1)]
        if len(near):
            p, q = one[at]
            # Boxes that meet and ends that lie on no common side: the segments meet.
            sides = turn(p, q, near[:, 0]) * turn(p, q, near[:, 1]), turn(near[:, 0], near[:, 1], p) * turn(near[:, 0], near[:, 1], q)
            if ((sides[0] <= 0) & (sides[1] <= 0)).any():
                return True
    return False


def _inside(point: np.ndarray, polygon: list[np.ndarray]) -> bool:
    """Whether a point that is on no ring lies in an odd number of the polygon's rings."""
    odd = False
    for ring in polygon:
        a, b = ring[:-1], ring[1:]
        up = a[:, 1] <= point[1]
        spans = up != (b[:, 1] <= point[1])
        left = turn(a[spans], b[spans], point) == np.where(up[spans], 1, -1)
        odd ^= bool(left.sum() % 2)
    return odd


def touch(one: list[list[np.ndarray]], two: list[list[np.ndarray]]) -> bool:
    """Whether two shapes cover a common point; rings themselves are covered, holes are not."""
    if _cross(_segments(one), _segments(two)):
        return True
    # Rings that never meet lie wholly inside or outside of each other.
    rings_in = lambda shape, other: any(_inside(ring[0], p) for polygon in shape for ring in polygon for p in other)
    return rings_in(one, two) or rings_in(two, one)


def _all(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges that begin at ``first``: each range's number and each place in it, range by range."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) + (first - np.cumsum(count) + count)[owner]


def touch_many(shapes: list[list[list[np.ndarray]]], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """``touch`` for many pairs at once, given by their places in ``shapes``.

    Pairs are worked through in groups that bound the comparisons held at a
    time; pairs of very detailed shapes are compared by themselves.
    """
    found, segments = np.zeros(len(one), bool), [_segments(s) for s in shapes]
    size = np.array([len(s) for s in segments])
    work = size[one] * size[two]
    for k in np.flatnonzero(work > COMPARISONS):
        found[k] = touch(shapes[one[k]], shapes[two[k]])
    small = np.flatnonzero(work <= COMPARISONS)
    if not len(small):
        return found

    line, first = np.concatenate(segments), np.cumsum(size) - size
    low, high = np.minimum(line[:, 0], line[:, 1]), np.maximum(line[:, 0], line[:, 1])
    west_south, east_north = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
    rings = np.array([sum(map(len, s)) for s in shapes])
    corner, first_ring = np.array([ring[0] for s in shapes for polygon in s for ring in polygon]), np.cumsum(rings) - rings
    polygon_of = np.repeat(np.arange(sum(map(len, shapes))), [sum(len(r) - 1 for r in polygon) for s in shapes for polygon in s])

    def near(a, b):
        """The segments of each ``a`` that meet the box of its ``b``, and where each pair's begin."""
        pair, at = _all(first[a], size[a])
        at_b = b[pair]
        keep = _both((low[at] <= east_north[at_b]) & (high[at] >= west_south[at_b]))
        count = np.bincount(pair[keep], minlength=len(a))
        return at[keep], np.cumsum(count) - count, count

    def cross(a, b):
        (of_a, from_a, n_a), (of_b, from_b, n_b) = near(a, b), near(b, a)
        pair, k = _all(np.zeros(len(a), int), n_a * n_b)
        i, j = of_a[from_a[pair] + k // n_b[pair]], of_b[from_b[pair] + k % n_b[pair]]
        meet = _both((low[i] <= high[j]) & (high[i] >= low[j]))
        pair, (p, q), (r, s) = pair[meet], line[i[meet]].swapaxes(0, 1), line[j[meet]].swapaxes(0, 1)
        out = np.zeros(len(a), bool)
        out[pair[(turn(p, q, r) * turn(p, q, s) <= 0) & (turn(r, s, p) * turn(r, s, q) <= 0)]] = True
        return out

    def ring_in(a, b):
        """Whether a ring of ``a`` begins inside an odd number of the rings of a polygon of ``b``."""
        pair, ring = _all(first_ring[a], rings[a])
        point, at = _all(first[b[pair]], size[b[pair]])
        up = line[at, 0, 1] <= corner[ring[point], 1]
        spans = up != (line[at, 1, 1] <= corner[ring[point], 1])
        point, at, up = point[spans], at[spans], up[spans]
        left = turn(line[at, 0], line[at, 1], corner[ring[point]]) == np.where(up, 1, -1)
        (point, _), count = np.unique(np.stack([point[left], polygon_of[at[left]]]), axis=1, return_counts=True)
        out = np.zeros(len(a), bool)
        out[pair[point[count % 2 == 1]]] = True
        return out

    groups = np.cumsum(work[small]) // COMPARISONS
    for group in np.split(small, np.flatnonzero(np.diff(groups)) + 1):
        found[group] = cross(one[group], two[group])
        apart = group[~found[group]]
        # Rings that never meet lie wholly inside or outside of each other.
        found[apart] = ring_in(one[apart], two[apart]) | ring_in(two[apart], one[apart])
    return found


def _boxes(batches):
    """Task function: the bounding box of each sound shape; others are left out."""
    for batch in batches:
        found = [polygons(wkb.as_py()) for wkb in batch.column(1)]
        sound = np.flatnonzero([f is not None for f in found])
        boxes = np.zeros((0, 4))
        if len(sound):
            corners = [np.concatenate([r for p in found[k] for r in p]) for k in sound]
            boxes = np.array([[*c.min(axis=0), *c.max(axis=0)] for c in corners])
        yield pa.RecordBatch.from_arrays(
            [c.take(pa.array(sound, pa.int64())) for c in batch.columns] + [pa.array(boxes[:, k].copy()) for k in range(4)],
            names=[*batch.schema.names, "west", "south", "east", "north"],
        )


def _compare(batches):
    """Task function: the pairs whose shapes touch.  A shape is read once for all its pairs of a batch."""
    for batch in batches:
        wkb = pa.chunked_array([batch.column(2), batch.column(3)]).combine_chunks().dictionary_encode()
        places = wkb.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        shapes = [polygons(g) for g in wkb.dictionary.to_pylist()]
        touching = touch_many(shapes, places[:len(batch)], places[len(batch):])
        yield batch.filter(pa.array(touching, pa.bool_())).select([0, 1])


def touching_shapes(shapes: DataFrame) -> DataFrame:
    """Pairs ``a`` before ``b`` of ids with a shape each that cover a common point.

    ``shapes`` has a string ``id``, which may repeat, and ``geometry``: a WKB
    polygon or multi-polygon in plain coordinates.  Anything else touches
    nothing.

    The side of a shape's cells is the power of two that fits its box, so it
    lies in few cells.  It is looked up in the coarser grids too, up to that of
    the largest shape, where smaller and larger ones meet.  Shapes that share
    several cells are compared in the one that holds the lower left corner of
    what their boxes have in common.
    """
    boxed = shapes.select("id", F.col("geometry").cast("binary").alias("geometry")).distinct()
    boxed = boxed.mapInArrow(_boxes, "id string, geometry binary, west double, south double, east double, north double")
    side = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"), F.lit(2.0**-20))
    boxed = boxed.withColumn("level", F.ceil(F.log2(side)).cast("int"))
    levels = boxed.select("level").distinct()

    def cells(level):
        size = F.pow(F.lit(2.0), level)
        span = lambda low, high: F.sequence(F.floor(F.col(low) / size), F.floor(F.col(high) / size))
        return F.explode(F.flatten(F.transform(span("west", "east"), lambda x: F.transform(span("south", "north"), lambda y: F.struct(x.alias("x"), y.alias("y"))))))

    own = boxed.select(*boxed.columns, cells(F.col("level")).alias("cell"))
    # At most one level for each power of two that a double can hold.
    coarser = [r.level for r in levels.collect()]
    wider = boxed.select(*boxed.columns, F.explode(F.array(*map(F.lit, coarser)) if coarser else F.array().cast("array<int>")).alias("at"))
    wider = wider.where("at >= level").select(*boxed.columns, "at", cells(F.col("at")).alias("cell"))
    large = own.select(*(F.col(c).alias(f"{c}_2") for c in boxed.columns), F.col("level").alias("at"), "cell")
    meet = (F.col("west") <= F.col("east_2")) & (F.col("east") >= F.col("west_2")) & (F.col("south") <= F.col("north_2")) & (F.col("north") >= F.col("south_2"))
    first = F.col("id") < F.col("id_2")
    # Shapes of one size find each other twice.
    once = (F.col("id") != F.col("id_2")) & ((F.col("level") < F.col("level_2")) | first)
    corner = lambda low: F.floor(F.greatest(low, f"{low}_2") / F.pow(F.lit(2.0), F.col("at")))
    once = once & (F.col("cell.x") == corner("west")) & (F.col("cell.y") == corner("south"))
    pairs = wider.join(large, ["at", "cell"]).where(meet & once)
    pick = lambda c, a, b: F.when(first, F.col(a)).otherwise(F.col(b)).alias(c)
    pairs = pairs.select(pick("a", "id", "id_2"), pick("b", "id_2", "id"), pick("one", "geometry", "geometry_2"), pick("two", "geometry_2", "geometry"))
    return pairs.mapInArrow(_compare, "a string, b string").distinct()


def neighbouring_economies(world_shapes: DataFrame, economies: DataFrame) -> DataFrame:
    """Pairs of listed economies whose map shapes touch or overlap."""
    own = world_shapes.select(F.col("iso_a3").alias("id"), "geometry").join(economies.select("id"), "id", "left_semi")
    return touching_shapes(own).toDF("economy_a", "economy_b")


# Task code travels with the job, so executors need no installed copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
