"""Exact planar predicates on polygons, points and segments, in NumPy.

These run inside Spark tasks on Arrow batches of candidate pairs that a
grid join and a bounding-box filter have already narrowed down.

Orientation tests use a floating-point filter: a determinant whose magnitude
is within the rounding bound of its terms is recomputed exactly with
rational arithmetic, so shared walls and vertices are classified exactly.

Location codes: -1 outside, 0 on the boundary, 1 in the interior.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

_EPS = np.finfo(float).eps / 2.0
# Error bound of a 2x2 orientation determinant computed in doubles.
_ORIENT_BOUND = (3.0 + 16.0 * _EPS) * _EPS

OUTSIDE, BOUNDARY, INTERIOR = -1, 0, 1


def orient(ax, ay, bx, by, cx, cy) -> np.ndarray:
    """Sign of the turn a -> b -> c: 1 left, -1 right, 0 collinear (exact)."""
    left = (bx - ax) * (cy - ay)
    right = (by - ay) * (cx - ax)
    det = np.asarray(left - right, dtype=float)
    sign = np.sign(det).astype(np.int8)
    unsure = np.abs(det) <= _ORIENT_BOUND * (np.abs(left) + np.abs(right))
    if unsure.any():
        # Rare: only now pay for full-shape copies of the inputs.
        ax, ay, bx, by, cx, cy = np.broadcast_arrays(
            *(np.asarray(v, dtype=float) for v in (ax, ay, bx, by, cx, cy))
        )
        for idx in zip(*np.nonzero(unsure)):
            fa, fb, fc, fd, fe, ff = (Fraction(float(v[idx])) for v in (ax, ay, bx, by, cx, cy))
            exact = (fc - fa) * (ff - fb) - (fd - fb) * (fe - fa)
            sign[idx] = (exact > 0) - (exact < 0)
    return sign


class Shape:
    """A point set or polygonal shape from flat arrays.

    ``xs``/``ys`` hold all positions; ``rings`` the positions per ring and
    ``parts`` the rings per part (ring 0 of a part is its shell).
    """

    def __init__(self, xs, ys, rings, parts):
        self.xs = np.asarray(xs if xs is not None else [], dtype=float)
        self.ys = np.asarray(ys if ys is not None else [], dtype=float)
        rings = np.asarray(rings if rings is not None else [], dtype=int)
        parts = np.asarray(parts if parts is not None else [], dtype=int)
        ring_starts = np.concatenate([[0], np.cumsum(rings)])[:-1] if len(rings) else np.array([], int)
        ring_part = np.repeat(np.arange(len(parts)), parts) if len(parts) else np.array([], int)
        x0, y0, x1, y1, owner, of_ring = [], [], [], [], [], []
        for ring, (start, size, part) in enumerate(zip(ring_starts, rings, ring_part)):
            if size < 2:
                continue
            rx = self.xs[start:start + size]
            ry = self.ys[start:start + size]
            if rx[0] != rx[-1] or ry[0] != ry[-1]:
                rx = np.append(rx, rx[0])
                ry = np.append(ry, ry[0])
            keep = (rx[:-1] != rx[1:]) | (ry[:-1] != ry[1:])
            x0.append(rx[:-1][keep]); y0.append(ry[:-1][keep])
            x1.append(rx[1:][keep]); y1.append(ry[1:][keep])
            owner.append(np.full(int(keep.sum()), part))
            of_ring.append(np.full(int(keep.sum()), ring))
        firsts = ring_starts[rings > 0] if len(rings) else np.array([], int)
        self.ring_x, self.ring_y = self.xs[firsts], self.ys[firsts]
        cat = lambda a: np.concatenate(a) if a else np.array([], dtype=float)
        self.x0, self.y0, self.x1, self.y1 = cat(x0), cat(y0), cat(x1), cat(y1)
        self.edge_part = np.concatenate(owner).astype(int) if owner else np.array([], int)
        self.edge_ring = np.concatenate(of_ring).astype(int) if of_ring else np.array([], int)
        self.n_parts = len(parts)

    @classmethod
    def of_edges(cls, x0, y0, x1, y1, part, ring) -> "Shape":
        """Some edges of a shape: enough for all tests within a height that these edges cover."""
        shape = cls([], [], [], [])
        shape.x0, shape.y0, shape.x1, shape.y1 = (np.asarray(v, dtype=float) for v in (x0, y0, x1, y1))
        shape.xs, shape.ys = shape.x0, shape.y0
        shape.edge_part, shape.edge_ring = np.asarray(part, dtype=int), np.asarray(ring, dtype=int)
        shape.n_parts = int(shape.edge_part.max(initial=-1)) + 1
        first = np.unique(shape.edge_ring, return_index=True)[1]
        shape.ring_x, shape.ring_y = shape.x0[first], shape.y0[first]
        return shape

    @property
    def empty(self) -> bool:
        return self.xs.size == 0

    @property
    def has_edges(self) -> bool:
        return self.x0.size > 0

    # -- point location -------------------------------------------------

    def locate(self, px, py) -> np.ndarray:
        """Location of each point relative to the closed polygonal area."""
        px = np.atleast_1d(np.asarray(px, dtype=float))[:, None]
        py = np.atleast_1d(np.asarray(py, dtype=float))[:, None]
        if not self.has_edges:
            return np.full(px.shape[0], OUTSIDE, dtype=np.int8)
        x0, y0, x1, y1 = self.x0[None, :], self.y0[None, :], self.x1[None, :], self.y1[None, :]
        o = orient(x0, y0, x1, y1, px, py)
        on = (
            (o == 0)
            & (px >= np.minimum(x0, x1)) & (px <= np.maximum(x0, x1))
            & (py >= np.minimum(y0, y1)) & (py <= np.maximum(y0, y1))
        )
        up = (y0 <= py) & (y1 > py) & (o > 0)
        down = (y1 <= py) & (y0 > py) & (o < 0)
        crossings = (up | down).astype(np.int32)
        inside = np.zeros(px.shape[0], dtype=bool)
        for part in range(self.n_parts):
            mask = self.edge_part == part
            if mask.any():
                inside |= (crossings[:, mask].sum(axis=1) % 2) == 1
        result = np.where(inside, INTERIOR, OUTSIDE).astype(np.int8)
        result[on.any(axis=1)] = BOUNDARY
        return result

    def interior_points(self) -> list[tuple[float, float]]:
        """One point strictly inside each part with area."""
        points = []
        for part in range(self.n_parts):
            mask = self.edge_part == part
            if not mask.any():
                continue
            x0, y0, x1, y1 = self.x0[mask], self.y0[mask], self.x1[mask], self.y1[mask]
            levels = np.unique(np.concatenate([y0, y1]))
            if levels.size < 2:
                continue
            i = (levels.size - 1) // 2
            y = (levels[i] + levels[i + 1]) / 2.0
            hit = ((y0 <= y) & (y1 > y)) | ((y1 <= y) & (y0 > y))
            if not hit.any():
                continue
            xh = x0[hit] + (y - y0[hit]) * (x1[hit] - x0[hit]) / (y1[hit] - y0[hit])
            xh = np.sort(xh)
            lefts, rights = xh[0::2], xh[1::2]
            n = min(lefts.size, rights.size)
            if n == 0:
                continue
            widths = rights[:n] - lefts[:n]
            k = int(np.argmax(widths))
            if widths[k] <= 0:
                continue
            points.append(((lefts[k] + rights[k]) / 2.0, y))
        return points

    # -- edge splitting -------------------------------------------------

    def pieces_against(self, other: "Shape"):
        """Split this shape's edges where ``other``'s edges meet them.

        Returns the midpoints of the pieces and whether each piece runs along
        an edge of ``other`` (so lies on its boundary).
        """
        if not self.has_edges:
            return np.array([]), np.array([]), np.array([], dtype=bool)
        n = self.x0.size
        px, py = self.x0[:, None], self.y0[:, None]
        qx, qy = self.x1[:, None], self.y1[:, None]
        dx, dy = qx - px, qy - py
        length2 = dx * dx + dy * dy
        if other.has_edges:
            rx, ry = other.x0[None, :], other.y0[None, :]
            sx, sy = other.x1[None, :], other.y1[None, :]
            o1 = orient(px, py, qx, qy, rx, ry)
            o2 = orient(px, py, qx, qy, sx, sy)
            o3 = orient(rx, ry, sx, sy, px, py)
            o4 = orient(rx, ry, sx, sy, qx, qy)
            proper = (o1.astype(int) * o2 < 0) & (o3.astype(int) * o4 < 0)
            d3 = (sx - rx) * (py - ry) - (sy - ry) * (px - rx)
            d4 = (sx - rx) * (qy - ry) - (sy - ry) * (qx - rx)
            with np.errstate(divide="ignore", invalid="ignore"):
                t_cross = d3 / (d3 - d4)
            tr = ((rx - px) * dx + (ry - py) * dy) / length2
            ts = ((sx - px) * dx + (sy - py) * dy) / length2
            r_on = (o1 == 0) & (tr > 0) & (tr < 1)
            s_on = (o2 == 0) & (ts > 0) & (ts < 1)
            ic, jc = np.nonzero(proper)
            ir, jr = np.nonzero(r_on)
            is_, js = np.nonzero(s_on)
            edge = np.concatenate([np.arange(n), np.arange(n), ic, ir, is_])
            t = np.concatenate([np.zeros(n), np.ones(n), t_cross[ic, jc], tr[ir, jr], ts[is_, js]])
        else:
            edge = np.concatenate([np.arange(n), np.arange(n)])
            t = np.concatenate([np.zeros(n), np.ones(n)])
        order = np.lexsort((t, edge))
        edge, t = edge[order], t[order]
        same = (edge[1:] == edge[:-1]) & (t[1:] > t[:-1])
        e = edge[:-1][same]
        tm = (t[:-1][same] + t[1:][same]) / 2.0
        mx = self.x0[e] + tm * (self.x1[e] - self.x0[e])
        my = self.y0[e] + tm * (self.y1[e] - self.y0[e])
        if other.has_edges and e.size:
            collinear = (o1 == 0) & (o2 == 0)
            lo, hi = np.minimum(tr, ts), np.maximum(tr, ts)
            along = (collinear[e] & (lo[e] <= tm[:, None]) & (hi[e] >= tm[:, None])).any(axis=1)
        else:
            along = np.zeros(e.size, dtype=bool)
        return mx, my, along

    def piece_locations(self, other: "Shape") -> np.ndarray:
        """Location, relative to ``other``, of every piece of this shape's edges."""
        mx, my, along = self.pieces_against(other)
        if mx.size == 0:
            return np.array([], dtype=np.int8)
        loc = other.locate(mx, my)
        loc[along] = BOUNDARY
        return loc


def within(a: Shape, b: Shape) -> bool:
    """No point of ``a`` outside the closed area of ``b``, and their interiors meet."""
    if a.empty or b.empty or not b.has_edges:
        return False
    if not a.has_edges:
        loc = b.locate(a.xs, a.ys)
        return bool((loc >= BOUNDARY).all() and (loc == INTERIOR).any())
    corners = b.locate(a.x0, a.y0)
    if (corners == OUTSIDE).any():
        return False
    if (corners == INTERIOR).all() and not edges_touch(a, b):
        # Every vertex strictly inside and no edge meets b's boundary, so each
        # ring of b lies wholly inside or wholly outside a; one inside (a hole
        # of b enclosed by a) means a is not within b.
        return not bool((a.locate(b.ring_x, b.ring_y) == INTERIOR).any())
    if (a.piece_locations(b) == OUTSIDE).any():
        return False
    if (b.piece_locations(a) == INTERIOR).any():
        return False
    points = a.interior_points()
    if not points:
        return False
    px, py = zip(*points)
    return bool((b.locate(px, py) != OUTSIDE).all())


def interiors_meet(a: Shape, b: Shape) -> bool:
    """Whether the interiors of two polygonal shapes share a point."""
    if not (a.has_edges and b.has_edges):
        return False
    if (a.piece_locations(b) == INTERIOR).any() or (b.piece_locations(a) == INTERIOR).any():
        return True
    for first, second in ((a, b), (b, a)):
        points = first.interior_points()
        if points:
            px, py = zip(*points)
            if (second.locate(px, py) == INTERIOR).any():
                return True
    return False


def _edge_tests(a: Shape, b: Shape):
    px, py = a.x0[:, None], a.y0[:, None]
    qx, qy = a.x1[:, None], a.y1[:, None]
    rx, ry = b.x0[None, :], b.y0[None, :]
    sx, sy = b.x1[None, :], b.y1[None, :]
    o1 = orient(px, py, qx, qy, rx, ry).astype(int)
    o2 = orient(px, py, qx, qy, sx, sy).astype(int)
    o3 = orient(rx, ry, sx, sy, px, py).astype(int)
    o4 = orient(rx, ry, sx, sy, qx, qy).astype(int)
    return (px, py, qx, qy, rx, ry, sx, sy), (o1, o2, o3, o4)


def edges_touch(a: Shape, b: Shape) -> bool:
    """Whether any edge of ``a`` shares a point with any edge of ``b``."""
    if not (a.has_edges and b.has_edges):
        return False
    # Cheap box test first: only edge pairs whose boxes meet are examined.
    ax0, ax1 = np.minimum(a.x0, a.x1)[:, None], np.maximum(a.x0, a.x1)[:, None]
    ay0, ay1 = np.minimum(a.y0, a.y1)[:, None], np.maximum(a.y0, a.y1)[:, None]
    bx0, bx1 = np.minimum(b.x0, b.x1)[None, :], np.maximum(b.x0, b.x1)[None, :]
    by0, by1 = np.minimum(b.y0, b.y1)[None, :], np.maximum(b.y0, b.y1)[None, :]
    near = (ax0 <= bx1) & (bx0 <= ax1) & (ay0 <= by1) & (by0 <= ay1)
    if not near.any():
        return False
    i, j = np.nonzero(near)
    px, py, qx, qy = a.x0[i], a.y0[i], a.x1[i], a.y1[i]
    rx, ry, sx, sy = b.x0[j], b.y0[j], b.x1[j], b.y1[j]
    o1 = orient(px, py, qx, qy, rx, ry).astype(int)
    o2 = orient(px, py, qx, qy, sx, sy).astype(int)
    o3 = orient(rx, ry, sx, sy, px, py).astype(int)
    o4 = orient(rx, ry, sx, sy, qx, qy).astype(int)
    collinear = (o1 == 0) & (o2 == 0)
    # Box overlap already holds, so collinear pairs overlap.
    return bool((((o1 * o2 <= 0) & (o3 * o4 <= 0)) | collinear).any())


def intersects(a: Shape, b: Shape) -> bool:
    """Whether the closed areas (or points) of two shapes share a point."""
    if a.empty or b.empty:
        return False
    if not a.has_edges:
        return bool((b.locate(a.xs, a.ys) >= BOUNDARY).any())
    if not b.has_edges:
        return bool((a.locate(b.xs, b.ys) >= BOUNDARY).any())
    (px, py, qx, qy, rx, ry, sx, sy), (o1, o2, o3, o4) = _edge_tests(a, b)
    collinear = (o1 == 0) & (o2 == 0)
    overlap = (
        (np.maximum(np.minimum(px, qx), np.minimum(rx, sx)) <= np.minimum(np.maximum(px, qx), np.maximum(rx, sx)))
        & (np.maximum(np.minimum(py, qy), np.minimum(ry, sy)) <= np.minimum(np.maximum(py, qy), np.maximum(ry, sy)))
    )
    hit = ((o1 * o2 <= 0) & (o3 * o4 <= 0) & ~collinear) | (collinear & overlap)
    if hit.any():
        return True
    # No boundaries meet, so a ring lies wholly inside or outside the other shape.
    return bool((b.locate(a.ring_x, a.ring_y) >= BOUNDARY).any() or (a.locate(b.ring_x, b.ring_y) >= BOUNDARY).any())


def shares_segment(a: Shape, b: Shape) -> bool:
    """Whether two boundaries overlap along a segment of positive length."""
    if not (a.has_edges and b.has_edges):
        return False
    (px, py, qx, qy, rx, ry, sx, sy), (o1, o2, _, _) = _edge_tests(a, b)
    collinear = (o1 == 0) & (o2 == 0)
    if not collinear.any():
        return False
    dx, dy = qx - px, qy - py
    length2 = dx * dx + dy * dy
    tr = ((rx - px) * dx + (ry - py) * dy) / length2
    ts = ((sx - px) * dx + (sy - py) * dy) / length2
    overlap = np.minimum(1.0, np.maximum(tr, ts)) - np.maximum(0.0, np.minimum(tr, ts))
    return bool((collinear & (overlap > 0)).any())


def distance_to(shape: Shape, x: float, y: float) -> float:
    """Planar distance from a point to the closed area (0 inside or on it)."""
    if shape.empty:
        return float("nan")
    if shape.has_edges and shape.locate([x], [y])[0] >= BOUNDARY:
        return 0.0
    if not shape.has_edges:
        return float(np.min(np.hypot(shape.xs - x, shape.ys - y)))
    dx, dy = shape.x1 - shape.x0, shape.y1 - shape.y0
    length2 = dx * dx + dy * dy
    t = np.clip(((x - shape.x0) * dx + (y - shape.y0) * dy) / length2, 0.0, 1.0)
    return float(np.min(np.hypot(x - (shape.x0 + t * dx), y - (shape.y0 + t * dy))))


def distance_many(px, py, shapes) -> np.ndarray:
    """``distance_to`` for many points, each with its own shape, given as (xs, ys, rings, parts)."""
    n = len(px)
    xs, ys, rings, _ = zip(*shapes)
    x0, y0, x1, y1, owner, *_, regular = _edges_of_many(xs, ys, rings)
    real = (x0 != x1) | (y0 != y1)
    x0, y0, x1, y1, owner = x0[real], y0[real], x1[real], y1[real], owner[real]
    qx, qy, dx, dy = px[owner], py[owner], x1 - x0, y1 - y0
    t = np.clip(((qx - x0) * dx + (qy - y0) * dy) / (dx * dx + dy * dy), 0.0, 1.0)
    found = np.full(n, np.inf)
    np.minimum.at(found, owner, np.hypot(qx - (x0 + t * dx), qy - (y0 + t * dy)))
    regular &= np.isfinite(found)
    plain = np.flatnonzero(regular)
    if plain.size:
        held = locate_many(px[plain], py[plain], [shapes[i] for i in plain]) >= BOUNDARY
        found[plain[held]] = 0.0
    for i in np.flatnonzero(~regular):
        found[i] = distance_to(Shape(*shapes[i]), px[i], py[i])
    return found


def within_many(b: Shape, axs, ays, arings, aparts) -> list:
    """``within(a_i, b)`` for many polygonal shapes ``a_i`` against one ``b``.

    The common cases are decided for all shapes at once: a vertex outside
    ``b`` means False; every vertex strictly inside, no edge meeting ``b``'s
    boundary and no ring of ``b`` inside the shape means True.  The rest
    (``None`` here) need the exact per-pair test.
    """
    n = len(axs)
    out: list = [None] * n
    if n == 0 or b.empty or not b.has_edges:
        return [False] * n
    sizes = np.array([0 if x is None else len(x) for x in axs])
    ring_counts = np.array([0 if r is None else len(r) for r in arings])
    if sizes.sum() == 0:
        return [False if s == 0 else None for s in sizes]
    X = np.concatenate([np.asarray(x, dtype=float) for x, s in zip(axs, sizes) if s])
    Y = np.concatenate([np.asarray(y, dtype=float) for y, s in zip(ays, sizes) if s])
    owner_of_pos = np.repeat(np.arange(n), sizes)
    rs = np.concatenate([np.asarray(r, dtype=int) for r, c in zip(arings, ring_counts) if c]) if ring_counts.sum() else np.array([], int)
    ring_owner = np.repeat(np.arange(n), ring_counts)
    ring_end = np.cumsum(rs) - 1
    ring_start = ring_end - rs + 1
    # Pairs with a ring that is short or not closed are left to the exact test.
    bad_ring = (rs < 4) | (X[ring_start] != X[ring_end]) | (Y[ring_start] != Y[ring_end])
    unsure = np.bincount(ring_owner[bad_ring], minlength=n) > 0
    unsure |= sizes == 0
    is_end = np.zeros(X.size, dtype=bool)
    is_end[ring_end] = True
    e0 = np.nonzero(~is_end)[0]
    ex0, ey0, ex1, ey1 = X[e0], Y[e0], X[e0 + 1], Y[e0 + 1]
    eowner = owner_of_pos[e0]
    loc = b.locate(ex0, ey0)
    any_out = np.bincount(eowner[loc == OUTSIDE], minlength=n) > 0
    all_in = np.bincount(eowner[loc != INTERIOR], minlength=n) == 0
    # Edges of the shapes that meet an edge of b (box test, then orientation).
    lo_x, hi_x = np.minimum(ex0, ex1)[:, None], np.maximum(ex0, ex1)[:, None]
    lo_y, hi_y = np.minimum(ey0, ey1)[:, None], np.maximum(ey0, ey1)[:, None]
    blo_x, bhi_x = np.minimum(b.x0, b.x1)[None, :], np.maximum(b.x0, b.x1)[None, :]
    blo_y, bhi_y = np.minimum(b.y0, b.y1)[None, :], np.maximum(b.y0, b.y1)[None, :]
    near = (lo_x <= bhi_x) & (blo_x <= hi_x) & (lo_y <= bhi_y) & (blo_y <= hi_y)
    touching = np.zeros(ex0.size, dtype=bool)
    if near.any():
        i, j = np.nonzero(near)
        o1 = orient(ex0[i], ey0[i], ex1[i], ey1[i], b.x0[j], b.y0[j]).astype(int)
        o2 = orient(ex0[i], ey0[i], ex1[i], ey1[i], b.x1[j], b.y1[j]).astype(int)
        o3 = orient(b.x0[j], b.y0[j], b.x1[j], b.y1[j], ex0[i], ey0[i]).astype(int)
        o4 = orient(b.x0[j], b.y0[j], b.x1[j], b.y1[j], ex1[i], ey1[i]).astype(int)
        hit = ((o1 * o2 <= 0) & (o3 * o4 <= 0)) | ((o1 == 0) & (o2 == 0))
        touching[i[hit]] = True
    touch = np.bincount(eowner[touching], minlength=n) > 0
    # A ring of b strictly inside a shape (even-odd over all the shape's edges).
    ring_inside = np.zeros(n, dtype=bool)
    for rx, ry in zip(b.ring_x, b.ring_y):
        o = orient(ex0, ey0, ex1, ey1, rx, ry)
        cross = ((ey0 <= ry) & (ey1 > ry) & (o > 0)) | ((ey1 <= ry) & (ey0 > ry) & (o < 0))
        ring_inside |= (np.bincount(eowner, weights=cross, minlength=n) % 2) == 1
    for k in range(n):
        if unsure[k]:
            continue
        if any_out[k]:
            out[k] = False
        elif all_in[k] and not touch[k] and not ring_inside[k]:
            out[k] = True
    return out


def _edges_of_many(xs_list, ys_list, rings_list):
    """Edges of many shapes at once, from flat arrays with closed rings.

    Returns the edge arrays, the owning shape of each edge, each ring's first
    position and owner, and which shapes are regular (every ring closed and at
    least two positions long); irregular shapes need the per-shape path.
    """
    n = len(xs_list)
    sizes = np.array([0 if x is None else len(x) for x in xs_list])
    counts = np.array([0 if r is None else len(r) for r in rings_list])
    regular = (sizes > 0) & (counts > 0)
    if not regular.any():
        empty = np.array([], dtype=float)
        none = np.array([], int)
        return empty, empty, empty, empty, none, empty, empty, none, regular
    X = np.concatenate([np.asarray(x, dtype=float) for x, s in zip(xs_list, sizes) if s])
    Y = np.concatenate([np.asarray(y, dtype=float) for y, s in zip(ys_list, sizes) if s])
    pos_owner = np.repeat(np.arange(n), sizes)
    rs = np.concatenate([np.asarray(r, dtype=int) for r, c in zip(rings_list, counts) if c])
    ring_owner = np.repeat(np.arange(n), counts)
    if rs.sum() != X.size:
        return _edges_of_many(xs_list, ys_list, [None] * n)
    ring_end = np.cumsum(rs) - 1
    ring_start = ring_end - rs + 1
    bad = (rs < 2) | (X[ring_start] != X[ring_end]) | (Y[ring_start] != Y[ring_end])
    regular &= np.bincount(ring_owner[bad], minlength=n) == 0
    is_end = np.zeros(X.size, dtype=bool)
    is_end[ring_end] = True
    e0 = np.nonzero(~is_end)[0]
    return X[e0], Y[e0], X[e0 + 1], Y[e0 + 1], pos_owner[e0], X[ring_start], Y[ring_start], ring_owner, regular


def _matches(left, right, n):
    """Index pairs (i, j) with left[i] == right[j]; both hold sorted numbers below n."""
    nl, nr = np.bincount(left, minlength=n), np.bincount(right, minlength=n)
    combos = nl * nr
    owner = np.repeat(np.arange(n), combos)
    k = np.arange(owner.size) - np.repeat(np.cumsum(combos) - combos, combos)
    return (np.cumsum(nl) - nl)[owner] + k // nr[owner], (np.cumsum(nr) - nr)[owner] + k % nr[owner]


def _any_inside(px, py, powner, ex0, ey0, ex1, ey1, eowner, n):
    """Per shape: whether any of its points lies inside its edges (even-odd test)."""
    # Only edges that reach a point's height can count.
    low, high = np.full(n, np.inf), np.full(n, -np.inf)
    np.minimum.at(low, powner, py)
    np.maximum.at(high, powner, py)
    reach = np.nonzero((np.minimum(ey0, ey1) <= high[eowner]) & (np.maximum(ey0, ey1) >= low[eowner]))[0]
    i, j = _matches(powner, eowner[reach], n)
    j = reach[j]
    o = orient(ex0[j], ey0[j], ex1[j], ey1[j], px[i], py[i])
    cross = ((ey0[j] <= py[i]) & (ey1[j] > py[i]) & (o > 0)) | ((ey1[j] <= py[i]) & (ey0[j] > py[i]) & (o < 0))
    odd = (np.bincount(i, weights=cross, minlength=px.size) % 2) == 1
    return np.bincount(powner[odd], minlength=n) > 0


def _near_other(x0, y0, x1, y1, owner, ox0, oy0, ox1, oy1, other_owner, n):
    """Indices of the edges that meet the bounding box of the pair's other shape."""
    box = [np.full(n, np.inf), np.full(n, np.inf), np.full(n, -np.inf), np.full(n, -np.inf)]
    np.minimum.at(box[0], other_owner, np.minimum(ox0, ox1))
    np.minimum.at(box[1], other_owner, np.minimum(oy0, oy1))
    np.maximum.at(box[2], other_owner, np.maximum(ox0, ox1))
    np.maximum.at(box[3], other_owner, np.maximum(oy0, oy1))
    return np.nonzero(
        (np.maximum(x0, x1) >= box[0][owner]) & (np.minimum(x0, x1) <= box[2][owner])
        & (np.maximum(y0, y1) >= box[1][owner]) & (np.minimum(y0, y1) <= box[3][owner])
    )[0]


def intersects_many(a_parts, b_parts) -> list:
    """``intersects(a_i, b_i)`` for aligned lists of shapes given as (xs, ys, rings).

    Edge pairs of each shape pair are expanded together for the whole list,
    so the tests run as a few array operations.  ``None`` marks pairs that
    need the per-pair test (points, empty or unclosed rings).
    """
    n = len(a_parts)
    if n == 0:
        return []
    ax0, ay0, ax1, ay1, aown, arx, ary, arown, areg = _edges_of_many(*zip(*a_parts))
    bx0, by0, bx1, by1, bown, brx, bry, brown, breg = _edges_of_many(*zip(*b_parts))
    hit_pair = np.zeros(n, dtype=bool)
    near_a = _near_other(ax0, ay0, ax1, ay1, aown, bx0, by0, bx1, by1, bown, n)
    near_b = _near_other(bx0, by0, bx1, by1, bown, ax0, ay0, ax1, ay1, aown, n)
    ia, ib = _matches(aown[near_a], bown[near_b], n)
    if ia.size:
        ia, ib = near_a[ia], near_b[ib]
        near = (
            (np.minimum(ax0[ia], ax1[ia]) <= np.maximum(bx0[ib], bx1[ib]))
            & (np.minimum(bx0[ib], bx1[ib]) <= np.maximum(ax0[ia], ax1[ia]))
            & (np.minimum(ay0[ia], ay1[ia]) <= np.maximum(by0[ib], by1[ib]))
            & (np.minimum(by0[ib], by1[ib]) <= np.maximum(ay0[ia], ay1[ia]))
        )
        ia, ib = ia[near], ib[near]
        if ia.size:
            o1 = orient(ax0[ia], ay0[ia], ax1[ia], ay1[ia], bx0[ib], by0[ib]).astype(int)
            o2 = orient(ax0[ia], ay0[ia], ax1[ia], ay1[ia], bx1[ib], by1[ib]).astype(int)
            o3 = orient(bx0[ib], by0[ib], bx1[ib], by1[ib], ax0[ia], ay0[ia]).astype(int)
            o4 = orient(bx0[ib], by0[ib], bx1[ib], by1[ib], ax1[ia], ay1[ia]).astype(int)
            # Boxes meet, so two collinear segments overlap.
            hit = ((o1 * o2 <= 0) & (o3 * o4 <= 0)) | ((o1 == 0) & (o2 == 0))
            hit_pair = np.bincount(aown[ia[hit]], minlength=n) > 0
    a_in_b = _any_inside(arx, ary, arown, bx0, by0, bx1, by1, bown, n)
    b_in_a = _any_inside(brx, bry, brown, ax0, ay0, ax1, ay1, aown, n)
    result = hit_pair | a_in_b | b_in_a
    regular = areg & breg
    return [bool(r) if ok else None for r, ok in zip(result, regular)]


def locate_many(px, py, shapes) -> np.ndarray:
    """Location of each point in its own shape, given as (xs, ys, rings, parts).

    Rings are taken as written, without a closing edge, so a shape may be any
    set of edges that holds all edges at the point's height.
    """
    n = len(px)
    xs, ys, rings, parts = zip(*shapes)
    x0, y0, x1, y1, owner, *_ = _edges_of_many(xs, ys, rings)
    ring_edges = np.maximum(np.concatenate([np.asarray(r, dtype=int) for r in rings]) - 1, 0)
    part_rings = np.concatenate([np.asarray(p, dtype=int) for p in parts])
    part = np.repeat(np.repeat(np.arange(part_rings.size), part_rings), ring_edges)
    qx, qy = px[owner], py[owner]
    o = orient(x0, y0, x1, y1, qx, qy)
    on = ((o == 0) & (qx >= np.minimum(x0, x1)) & (qx <= np.maximum(x0, x1))
          & (qy >= np.minimum(y0, y1)) & (qy <= np.maximum(y0, y1)))
    cross = ((y0 <= qy) & (y1 > qy) & (o > 0)) | ((y1 <= qy) & (y0 > qy) & (o < 0))
    inside = (np.bincount(part, weights=cross, minlength=part_rings.size) % 2) == 1
    part_owner = np.repeat(np.arange(n), [len(p) for p in parts])
    found = np.where(np.bincount(part_owner[inside], minlength=n) > 0, INTERIOR, OUTSIDE)
    found[np.bincount(owner[on], minlength=n) > 0] = BOUNDARY
    return found
