"""Planar predicates against JTS on generated shapes with integer corners.

Integer coordinates on a small grid make shared edges, shared vertices and
collinear overlaps common, which is where exactness matters.
"""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from jts import Jts

from geointake.functions.planar import Shape, interiors_meet, intersects, intersects_many, within, within_many

coord = st.integers(min_value=0, max_value=8)


@st.composite
def rectangle(draw):
    x0, x1 = sorted(draw(st.lists(coord, min_size=2, max_size=2, unique=True)))
    y0, y1 = sorted(draw(st.lists(coord, min_size=2, max_size=2, unique=True)))
    return (x0, y0, x1, y1)


def ring(x0, y0, x1, y1, clockwise=False):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return pts[::-1] if clockwise else pts


@st.composite
def container(draw):
    """A rectangle, a rectangle with a hole, a U shape, or two separate rectangles."""
    kind = draw(st.sampled_from(["box", "holed", "u", "two"]))
    x0, y0, x1, y1 = draw(rectangle())
    if kind == "holed" and x1 - x0 >= 3 and y1 - y0 >= 3:
        hx0 = draw(st.integers(x0 + 1, x1 - 2))
        hy0 = draw(st.integers(y0 + 1, y1 - 2))
        hx1 = draw(st.integers(hx0 + 1, x1 - 1))
        hy1 = draw(st.integers(hy0 + 1, y1 - 1))
        return [[ring(x0, y0, x1, y1), ring(hx0, hy0, hx1, hy1, clockwise=True)]]
    if kind == "u" and x1 - x0 >= 3 and y1 - y0 >= 2:
        a = draw(st.integers(x0 + 1, x1 - 2))
        b = draw(st.integers(a + 1, x1 - 1))
        c = draw(st.integers(y0 + 1, y1 - 1))
        return [[[(x0, y0), (x1, y0), (x1, y1), (b, y1), (b, c), (a, c), (a, y1), (x0, y1), (x0, y0)]]]
    if kind == "two" and x1 - x0 >= 3:
        m = draw(st.integers(x0 + 1, x1 - 2))
        return [[ring(x0, y0, m, y1)], [ring(m + 1, y0, x1, y1)]]
    return [[ring(x0, y0, x1, y1)]]


@st.composite
def piece(draw):
    """A rectangle, a triangle, or two separate rectangles."""
    kind = draw(st.sampled_from(["box", "triangle", "two"]))
    if kind == "triangle":
        pts = draw(st.lists(st.tuples(coord, coord), min_size=3, max_size=3, unique=True))
        (ax, ay), (bx, by), (cx, cy) = pts
        if (bx - ax) * (cy - ay) - (by - ay) * (cx - ax) == 0:
            return [[ring(*draw(rectangle()))]]
        return [[pts + [pts[0]]]]
    if kind == "two":
        a, b = draw(rectangle()), draw(rectangle())
        if a[2] < b[0] or b[2] < a[0] or a[3] < b[1] or b[3] < a[1]:
            return [[ring(*a)], [ring(*b)]]
    return [[ring(*draw(rectangle()))]]


def to_shape(parts) -> Shape:
    xs, ys, rings, counts = [], [], [], []
    for part in parts:
        counts.append(len(part))
        for r in part:
            rings.append(len(r))
            for x, y in r:
                xs.append(float(x))
                ys.append(float(y))
    return Shape(xs, ys, rings, counts)


def to_wkt(parts) -> str:
    polys = ["(" + ", ".join("(" + ", ".join(f"{x} {y}" for x, y in r) + ")" for r in part) + ")" for part in parts]
    return "MULTIPOLYGON (" + ", ".join(polys) + ")"


@pytest.fixture(scope="module")
def jts(spark):
    return Jts(spark)


@settings(max_examples=300, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=piece(), b=container())
@example(a=[[ring(0, 0, 1, 1)], [ring(4, 4, 5, 5)]], b=[[ring(3, 3, 8, 8)]])
def test_predicates_match_jts(jts, a, b):
    ga, gb = jts.read(to_wkt(a)), jts.read(to_wkt(b))
    sa, sb = to_shape(a), to_shape(b)
    assert within(sa, sb) == ga.within(gb)
    assert within_many(sb, [sa.xs], [sa.ys], [[len(r) for p in a for r in p]], [[len(p) for p in a]])[0] in (
        None, ga.within(gb))
    assert intersects(sa, sb) == ga.intersects(gb)
    rings_a = [len(r) for p in a for r in p]
    rings_b = [len(r) for p in b for r in p]
    assert intersects_many([(sa.xs, sa.ys, rings_a)], [(sb.xs, sb.ys, rings_b)])[0] == ga.intersects(gb)
    assert interiors_meet(sa, sb) == ga.relate(gb, "T********")
