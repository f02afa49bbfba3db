"""Metric trees for nearest-entry assignment: the anchors hierarchy.

Points gather around anchors, each new anchor taking over the points that are
nearer to it than to their own.  The anchors' balls are then joined pairwise from
the middle out, smallest joint ball first, and large anchors are split the same
way inside.  Every ball keeps the sum and the number of its points, so a ball that
belongs to one codebook entry as a whole is counted without looking inside.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

LEAF = 256


@dataclass
class _Ball:
    centre: np.ndarray
    radius: float
    total: np.ndarray
    size: int
    rows: np.ndarray | None = None
    inner: tuple[_Ball, _Ball] | None = None


def _leaf(points: np.ndarray, rows: np.ndarray) -> _Ball:
    own = points[rows]
    total = own.sum(axis=0)
    centre = total / len(rows)
    return _Ball(centre, math.sqrt(((own - centre) ** 2).sum(axis=1).max()), total, len(rows), rows)


def _joined(a: _Ball, b: _Ball) -> _Ball:
    total, size = a.total + b.total, a.size + b.size
    centre = total / size
    radius = max(math.dist(centre, x.centre) + x.radius for x in (a, b))
    return _Ball(centre, radius, total, size, inner=(a, b))


def _around_anchors(points: np.ndarray, most: int) -> np.ndarray:
    """Each point's anchor, for up to ``most`` anchors; fewer where points are alike."""
    anchors = points[:1]
    owner = np.zeros(len(points), dtype=np.int64)
    nearest = ((points - anchors[0]) ** 2).sum(axis=1)
    while len(anchors) < most:
        furthest = int(nearest.argmax())
        if nearest[furthest] == 0:
            break
        new = points[furthest]
        # a point less than half as far from its anchor as the new one is cannot be nearer to the new one
        may_move = np.flatnonzero(4 * nearest > ((anchors - new) ** 2).sum(axis=1)[owner])
        distance = ((points[may_move] - new) ** 2).sum(axis=1)
        moves = distance < nearest[may_move]
        owner[may_move[moves]], nearest[may_move[moves]] = len(anchors), distance[moves]
        anchors = np.vstack([anchors, new])
    return owner


def _grown(points: np.ndarray, rows: np.ndarray) -> _Ball:
    if len(rows) <= LEAF:
        return _leaf(points, rows)
    owner = _around_anchors(points[rows], math.isqrt(len(rows)))
    if not owner.any():
        return _leaf(points, rows)
    by_owner = np.argsort(owner, kind="stable")
    groups = np.split(rows[by_owner], np.flatnonzero(np.diff(owner[by_owner])) + 1)
    balls = [_grown(points, group) for group in groups]
    # join the two balls with the smallest ball around both, until one is left
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    joint = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2)) + radii[:, None] + radii
    np.fill_diagonal(joint, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(joint.argmin()), len(balls))
        balls[a] = _joined(balls[a], balls[b])
        centres[a], radii[a] = balls[a].centre, balls[a].radius
        joint[b] = joint[:, b] = np.inf
        live = np.flatnonzero(np.isfinite(joint[a]))
        joint[a, live] = joint[live, a] = np.sqrt(((centres[live] - centres[a]) ** 2).sum(axis=1)) + radii[live] + radii[a]
        root = a
    return balls[root]


@dataclass
class BallTree:
    """A tree over whole-number points; every ball covers a run of ``order``.

    ``runs`` holds each ball's first and last place and its two inner balls
    (0: none), ``spheres`` its centre and radius, ``totals`` the sum of its points.
    """

    order: np.ndarray
    runs: np.ndarray
    spheres: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> BallTree:
        runs, spheres, totals, order = [], [], [], []
        waiting, place = [(_grown(points, np.arange(len(points))), -1, 0)], 0
        while waiting:
            ball, outer, side = waiting.pop()
            if outer >= 0:
                runs[outer][side] = len(runs)
            if ball.inner:
                waiting += [(ball.inner[1], len(runs), 3), (ball.inner[0], len(runs), 2)]
            else:
                order.append(ball.rows)
            runs.append([place, place + ball.size, 0, 0])
            place += 0 if ball.inner else ball.size
            spheres.append([*ball.centre, ball.radius])
            totals.append(ball.total)
        return cls(np.concatenate(order), np.array(runs), np.array(spheres), np.array(totals))

    def nearest(self, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each point's nearest entry (ties to the lower index), and every entry's sum and number of points.

        A ball hands down only those entries that can be nearest to a point in it.
        """
        found = np.zeros(len(points), dtype=np.int64)
        sums, sizes = np.zeros(entries.shape), np.zeros(len(entries), dtype=np.int64)
        waiting = [(0, np.arange(len(entries)))]
        while waiting:
            ball, left = waiting.pop()
            first, last, *inner = self.runs[ball]
            centre, radius = self.spheres[ball, :-1], self.spheres[ball, -1]
            own = entries[left]
            distance = ((own - centre) ** 2).sum(axis=1)
            best = int(distance.argmin())
            # how much nearer the best entry stays to any point of the ball
            lead = distance - distance[best] - 2 * radius * np.sqrt(((own - own[best]) ** 2).sum(axis=1))
            left = left[lead <= 1e-9 * (1 + distance)]
            if len(left) == 1:
                found[self.order[first:last]] = left[0]
                sums[left[0]] += self.totals[ball]
                sizes[left[0]] += last - first
            elif inner[0]:
                waiting += [(inner[0], left), (inner[1], left)]
            else:
                rows = self.order[first:last]
                own = points[rows]
                nearest = left[((own[:, None] - entries[left]) ** 2).sum(axis=2).argmin(axis=1)]
                found[rows] = nearest
                np.add.at(sums, nearest, own)
                np.add.at(sizes, nearest, 1)
        return found, sums, sizes
