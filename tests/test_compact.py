"""Compact turfs: equal sizes, and no exchange of doors that would make two turfs much more compact."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
from doorgrid.plans import jobs


def _distance(a, b):
    """Haversine distance in metres between places in degrees."""
    a, b = np.radians(a), np.radians(b)
    h = np.sin((a[..., 0] - b[..., 0]) / 2) ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((a[..., 1] - b[..., 1]) / 2) ** 2
    return 2 * 6371008.8 * np.arcsin(np.sqrt(h))


def _spread(doors):
    return _distance(doors, doors.mean(-2, keepdims=True)).sum(-1)


def _best_gain(a, b):
    """What the best exchange of two doors gains, trying every one in full."""
    n, m = len(a), len(b)
    swapped_a, swapped_b = np.tile(a, (n * m, 1, 1)), np.tile(b, (n * m, 1, 1))
    x, y = np.divmod(np.arange(n * m), m)
    swapped_a[np.arange(n * m), x], swapped_b[np.arange(n * m), y] = b[y], a[x]
    return _spread(a) + _spread(b) - (_spread(swapped_a) + _spread(swapped_b)).min()


def _turfs(rows, place):
    members = defaultdict(lambda: defaultdict(list))
    for r in rows:
        members[r["geo"]][r["turf"]].append(place[r["id"]])
    return {g: {t: np.array(x) for t, x in ts.items()} for g, ts in members.items()}


def _check_sizes(rows):
    sizes, doors = Counter((r["geo"], r["turf"]) for r in rows), Counter(r["geo"] for r in rows)
    for geo, n in doors.items():
        own = {t: k for (g, t), k in sizes.items() if g == geo}
        assert sorted(own) == list(range(1, -(-n // 20) + 1)) and max(own.values()) - min(own.values()) <= 1
    assert all(r["turf_size"] == sizes[r["geo"], r["turf"]] for r in rows)


def test_no_exchange_is_left(spark, medium_dir):
    rows = jobs.compact_turf_run(spark, medium_dir).collect()
    _check_sizes(rows)
    places = jobs.build_universe(spark, medium_dir).collect()
    place = {r["id"]: (r["lat"], r["lon"]) for r in places}
    assert len({r["id"] for r in rows}) == len(rows) > 0.9 * len(place)
    for turfs in _turfs(rows, place).values():
        for a, b in itertools.combinations(turfs.values(), 2):
            gain = _best_gain(a, b)
            assert gain <= 1 or gain <= 0.01 * (_spread(a) + _spread(b))
