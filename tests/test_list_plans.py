"""Best cuts, connected lists, launch plans, reach, buildings and lasting numbers, against plain versions."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from doorgrid.functions.geo import haversine_mm
from doorgrid.operators.best_cut import best_range_tiles
from doorgrid.operators.buildings import building_lists
from doorgrid.operators.connected import connected_groups, touching_turfs
from doorgrid.operators.renumber import keep_numbers
from doorgrid.plans import jobs


def _miss(n):
    return max(10 - n, n - 20, 0)


# ---------------------------------------------------------------- best cut

def _all_cuts(tile, counts, deepest):
    """Every way to cut ``tile``, as tuples of occupied tiles."""
    yield (tile,)
    if len(tile) < deepest:
        children = [tile + c for c in "0123" if any(k.startswith(tile + c) for k in counts)]
        for parts in itertools.product(*(list(_all_cuts(c, counts, deepest)) for c in children)):
            yield sum(parts, ())


def test_best_cut_equals_trying_all_cuts(spark):
    rnd = random.Random(4)
    rows = []
    for area in range(25):
        keys = {"".join(rnd.choices("0123", k=4)) for _ in range(rnd.randint(1, 7))}
        rows += [(f"a{area}", "3" + k[1:], rnd.choice([1, 4, 9, 12, 19, 30])) for k in {"3" + k[1:]: k for k in keys}.values()]
    found = defaultdict(set)
    for r in best_range_tiles(spark.createDataFrame(rows, "geo string, quadkey string, n long"), 10, 20, 1, 4).collect():
        found[r["geo"]].add(r["turf"])
    for geo in {r[0] for r in rows}:
        counts = {k: n for g, k, n in rows if g == geo}

        def total(cut):
            return sum(_miss(sum(n for k, n in counts.items() if k.startswith(t))) for t in cut)

        cuts = list(_all_cuts("3", counts, 4))
        best = min(map(total, cuts))
        assert total(found[geo]) == best
        assert all(sum(k.startswith(t) for t in found[geo]) == 1 for k in counts)
        assert len(found[geo]) == min(len(c) for c in cuts if total(c) == best)


def test_best_run_is_never_worse_than_the_density_cut(spark, medium_dir):
    lists = jobs.best_range_turf_run(spark, medium_dir).where("turf is not null")
    sizes = lists.groupBy("geo", "turf").agg(F.count("*").alias("n"), F.max("turf_size").alias("told")).collect()
    assert all(r["n"] == r["told"] for r in sizes)
    plain = jobs.cut.assign_turfs(lists.select("id", "geo", F.substring("quadkey", 1, 14).alias("quadkey")))
    plain = plain.groupBy("geo", "turf").count().collect()
    assert sum(_miss(r["n"]) for r in sizes) <= sum(_miss(r["count"]) for r in plain)
    labels = lists.select("geo", "turf", "list_number").distinct().collect()
    assert len({r["list_number"] for r in labels}) == len(labels) == len(sizes)


# ---------------------------------------------------------------- connected lists

def _square(tile):
    """Corner and side of a tile in units of the finest level."""
    x, y = (int("".join(str(int(d) >> bit & 1) for d in tile), 2) for bit in (0, 1))
    side = 2 ** (14 - len(tile))
    return x * side, y * side, side


def _touch(a, b):
    (ax, ay, s), (bx, by, t) = _square(a), _square(b)
    across, along = min(ax + s, bx + t) - max(ax, bx), min(ay + s, by + t) - max(ay, by)
    return min(across, along) == 0 and max(across, along) > 0


def test_connected_lists_keep_their_laws(spark, medium_dir):
    rows = jobs.connected_turf_run(spark, medium_dir).where("geo is not null and turf is not null").collect()
    size, group = Counter((r["geo"], r["turf"]) for r in rows), {(r["geo"], r["turf"]): r["final_turf"] for r in rows}
    by_geo = defaultdict(list)
    for geo, turf in size:
        by_geo[geo].append(turf)
    for geo, turfs in by_geo.items():
        touching = {(a, b) for a, b in itertools.permutations(turfs, 2) if _touch(a, b)}
        members = defaultdict(list)
        for t in turfs:
            members[group[geo, t]].append(t)
        n = {g: sum(size[geo, t] for t in ts) for g, ts in members.items()}
        for g, ts in members.items():
            assert g == min(ts, key=lambda t: (-size[geo, t], t))
            assert sum(size[geo, t] >= 10 for t in ts) <= 1 and (len(ts) == 1 or n[g] <= 49)
            reached, left = {ts[0]}, set(ts[1:])
            while more := {t for t in left if any((t, r) in touching for r in reached)}:
                reached, left = reached | more, left - more
            assert not left
        for a, b in touching:
            ga, gb = group[geo, a], group[geo, b]
            assert ga == gb or n[ga] >= 10 or n[gb] > 40
    assert all(r["final_turf_size"] == sum(size[k] for k in size if k[0] == r["geo"] and group[k] == r["final_turf"]) for r in rows[:50])


def test_turfs_touch_across_levels(spark):
    turfs = ["000", "001", "0020", "0021", "003", "01", "3"]
    table = spark.createDataFrame([("g", t) for t in turfs] + [("h", "002")], "geo string, turf string")
    found = {(r["a"], r["b"]) for r in touching_turfs(table, 1).collect()}
    assert found == {(a, b) for a, b in itertools.combinations(sorted(turfs), 2) if _touch(a, b)}
    sizes = spark.createDataFrame([("g", "00", 3), ("g", "01", 4), ("g", "02", 38), ("g", "03", 45)], "geo string, turf string, n long")
    assert {r["turf"]: r["final_turf"] for r in connected_groups(sizes, min_zoom=1).collect()} == {"00": "02", "01": "02", "02": "02", "03": "03"}


# ---------------------------------------------------------------- launch plans and reach

def test_covering_order_equals_plain_greedy_choice(spark, medium_dir):
    points = {(r["geo"], r["tile"]): r["rank"] for r in jobs.launch_points(spark, medium_dir).collect()}
    reach = defaultdict(set)
    for r in jobs.nearest_doors(spark, medium_dir).collect():
        reach[r["geo"], r["tile"]].add(r["id"])
    want = []
    for geo in {g for g, _ in reach}:
        left, seen = {t: set(ids) for (g, t), ids in reach.items() if g == geo}, set()
        for pick in itertools.count(1):
            tile = min(left, key=lambda t: (-len(left[t] - seen), points[geo, t]))
            new = left[tile] - seen
            if not new:
                break
            seen |= new
            want.append((geo, tile, pick, len(new), len(seen)))
    found = jobs.covering_launch_points(spark, medium_dir).select("geo", "tile", "pick", "new_doors", "reached")
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_reach_equals_measuring_every_pair(spark, medium_dir):
    found = {r["location_id"]: (r["doors"], r["only_here"]) for r in jobs.staging_reach(spark, medium_dir).collect()}
    places = spark.read.parquet(f"{medium_dir}/staging_locations.parquet").select("location_id", "latitude", "longitude")
    doors = jobs.build_universe(spark, medium_dir).where(jobs.valid_coordinates("lat", "lon")).select("id", "lat", "lon")
    near = places.dropna().join(F.broadcast(doors), haversine_mm("latitude", "longitude", "lat", "lon") <= 1_000_000).collect()
    by_door = Counter(r["id"] for r in near)
    want = {r["location_id"]: [0, 0] for r in places.dropna().collect()}
    for r in near:
        want[r["location_id"]][0] += 1
        want[r["location_id"]][1] += by_door[r["id"]] == 1
    assert found == {k: tuple(v) for k, v in want.items()} and any(d for d, _ in found.values())


# ---------------------------------------------------------------- buildings

def _plain_lists(rows):
    buildings = defaultdict(lambda: defaultdict(list))
    for i, geo, lat, lon, address in rows:
        text = " ".join((address or "").split("(")[0].lower().split())
        words = text.split(" ")
        for k, (a, b) in enumerate(zip(words, words[1:])):
            if a == "apt" and re.fullmatch("[0-9]{1,6}[a-z]?", b):
                number, letter = re.fullmatch("([0-9]+)([a-z]?)", b).groups()
                buildings[geo, lat, lon, " ".join(words[:k])][int(number), letter].append(i)
                break
    out = []
    for building, units in buildings.items():
        if sum(map(len, units.values())) < 20:
            continue
        lists = []
        for unit in sorted(units):
            if not lists or sum(len(units[u]) for u in lists[-1]) + len(units[unit]) > 20:
                lists.append([])
            lists[-1].append(unit)
        for k, names in enumerate(lists, 1):
            size = sum(len(units[u]) for u in names)
            out += [(i, *building, f"{u[0]}{u[1]}", k, size) for u in names for i in units[u]]
    return sorted(out)


def test_buildings_are_listed_unit_by_unit(spark, medium_dir):
    rnd = random.Random(2)
    streets = ["1 Elm St", " 1  elm st", "2 Apt Row", "3 Oak"]
    rows = [(i, rnd.choice("ab"), 1.0, 2.0, f"{rnd.choice(streets)} {rnd.choice(['Apt', 'APT', 'apt'])} {rnd.randint(1, 12):03d}{rnd.choice(['', 'A', 'b'])}{rnd.choice(['', ' (note)'])}") for i in range(600)]
    rows += [(1000 + i, "a", 3.0, 3.0, "9 Long Rd Apt 7") for i in range(45)] + [(2000 + i, "a", 3.0, 3.0, "9 Long Rd Apt 1234567") for i in range(30)] + [(3000, "a", 3.0, 3.0, None)]
    table = spark.createDataFrame(rows, "id long, geo string, lat double, lon double, address string")
    assert sorted(map(tuple, building_lists(table).collect())) == _plain_lists(rows)
    stored = spark.read.parquet(f"{medium_dir}/targets.parquet").dropDuplicates(["id"]).where("county_code is not null")
    stored = stored.where(jobs.valid_coordinates("address_latitude", "address_longitude"))
    rows = [tuple(r) for r in stored.select("id", "county_code", "address_latitude", "address_longitude", "address").collect()]
    assert sorted(map(tuple, jobs.building_lists(spark, medium_dir).collect())) == _plain_lists(rows)


# ---------------------------------------------------------------- lasting numbers

def _plain_numbers(before, after):
    old, new, shared = {}, {}, Counter()
    turf_of = {i: (g, t) for i, g, t, _, label in before if label}
    for _, g, t, _, label in before:
        if label:
            old[g, t] = label
    for i, g, t, size, label in after:
        if label:
            new[g, t] = size
            if i in turf_of and turf_of[i][0] == g:
                shared[g, turf_of[i][1], t] += 1
    labels, used = {}, set()
    for (g, a, b), _ in sorted(shared.items(), key=lambda x: (-x[1], x[0][1], x[0][2])):
        if (g, a) not in used and (g, b) not in labels:
            used.add((g, a))
            labels[g, b] = (old[g, a], True)
    highest = Counter()
    for (g, _), label in old.items():
        highest[g] = max(highest[g], int(label.rsplit(" - ")[-1]))
    for (g, t), _ in sorted(new.items(), key=lambda x: (-x[1], x[0][1])):
        if (g, t) not in labels:
            highest[g] += 1
            labels[g, t] = (f"{g} - {highest[g]:02d}", False)
    return sorted((i, g, t, size, *labels[g, t]) for i, g, t, size, label in after if label)


@pytest.mark.parametrize("seed", range(2))
def test_numbers_stay_with_their_lists(spark, seed):
    rnd = random.Random(seed)
    schema = "id long, geo string, final_turf string, final_turf_size long, final_list_number string"

    def lists():
        turf = {i: (rnd.choice("ab"), f"{rnd.randint(0, 12):04b}" if rnd.random() < 0.9 else None) for i in rnd.sample(range(260), 200)}
        size = Counter(turf.values())
        rank = {k: r for g in "ab" for r, k in enumerate(sorted((k for k in size if k[0] == g), key=lambda k: (-size[k], str(k[1]))), 1)}
        return [(i, *k, size[k] if k[1] else None, f"{k[0]} - {rank[k]:02d}" if k[1] else None) for i, k in turf.items()]

    before, after = lists(), lists()
    found = keep_numbers(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema))
    assert sorted(map(tuple, found.collect())) == _plain_numbers(before, after)


def test_recut_keeps_numbers(spark, small_dir):
    columns = ["id", "geo", "final_turf", "final_turf_size", "final_list_number"]
    before, after = (job(spark, small_dir).select(columns).collect() for job in (jobs.final_lists, jobs.returf_with_changes))
    found = sorted(map(tuple, jobs.returf_keep_numbers(spark, small_dir).collect()))
    assert found == _plain_numbers(list(map(tuple, before)), list(map(tuple, after)))
