"""Plain DuckDB SQL for the jobs whose result SQL can state.

These are independent checks of the Spark jobs, run over the same input
tables registered as views under their own names. They are written the
straightforward way: record-level counts, brute-force neighbour searches over
every pair in an area, no grid, no split ranking. Shared steps are common
table expressions built by the functions below; each ``*_SQL`` constant is one
full query. Variants (other thresholds, areas or filters) nest a whole
``WITH`` block in a subquery.
"""

from __future__ import annotations

# Earth radius in metres and the Web Mercator latitude limit.
_R = "6371008.8"
_MAXLAT = "85.05112878"
# The usual targeting filter: active registration and a support score of 50 or more.
_ACTIVE = "lower(trim(registration_status)) = 'active' AND support_score >= 50"


def _valid(lat: str, lon: str) -> str:
    return (f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon}) "
            f"AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)")


def _metres(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"(2 * {_R} * asin(least(sqrt({a}), 1.0)))"


def _dist_mm(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"CAST(floor({_metres(lat1, lon1, lat2, lon2)} * 1000 + 0.5) AS BIGINT)"


def _quadkey(lat: str, lon: str, z: int) -> str:
    n = 2 ** z
    clat = f"least(greatest({lat}, -{_MAXLAT}), {_MAXLAT})"
    x = f"least(greatest(CAST(floor({n} * ({lon} + 180) / 360) AS BIGINT), 0), {n - 1})"
    s = f"sin(radians({clat}))"
    y = (f"least(greatest(CAST(floor({n} * (0.5 - ln((1 + {s}) / (1 - {s})) / (4 * pi()))) "
         f"AS BIGINT), 0), {n - 1})")
    digits = (f"array_to_string(list_transform(range({z - 1}, -1, -1), "
              f"lambda i: (({x} >> i) & 1) + 2 * (({y} >> i) & 1)), '')")
    return f"CASE WHEN {_valid(lat, lon)} THEN {digits} END"


def _tile_xy(tile: str, bit: str) -> str:
    """Column (bit '% 2') or row (bit '// 2') index of a tile key."""
    return (f"list_sum(list_transform(range(1, length({tile}) + 1), lambda i: "
            f"(CAST(substr({tile}, i, 1) AS INTEGER) {bit}) * pow(2, length({tile}) - i)))")


def _label(geo: str, rank: str) -> str:
    return f"{geo} || ' - ' || printf('%02d', {rank})"


def universe_cte(geo: str = "county_code", where: str = "TRUE", targets: str = "targets",
                 keys: str | None = None) -> str:
    """``t`` distinct targets, ``k`` usable keys, ``u`` the universe."""
    k = keys or """SELECT id, substr(quadkey, 1, 14) AS quadkey FROM person_quadkeys
      WHERE regexp_full_match(quadkey, '[0-3]+') AND length(quadkey) >= 14
      QUALIFY row_number() OVER (PARTITION BY id) = 1"""
    return f"""
t AS (SELECT * FROM {targets} QUALIFY row_number() OVER (PARTITION BY id) = 1),
k AS ({k}),
u AS (SELECT t.id, t.{geo} AS geo, t.first_name || ' ' || t.last_name AS name,
             t.address_latitude AS lat, t.address_longitude AS lon, k.quadkey,
             t.state, t.city, t.county, t.zip, t.address
      FROM t LEFT JOIN k ON t.id = k.id WHERE {where})"""


def cut_cte(thresholds: dict[int, int] | None = None, **universe) -> str:
    """Universe, record-level tile counts, densest child, zoom, turfs and numbers."""
    th = thresholds or {L: 20 for L in range(10, 15)}
    zoom = "CASE " + " ".join(f"WHEN max_{L} >= {th[L]} THEN {L}" for L in (14, 13, 12, 11, 10)) \
        + " ELSE 9 END"
    maxes = ",\n              ".join(
        f"max(CASE WHEN lv.zoom = {L} THEN pm.m END) AS max_{L}" for L in range(10, 15))
    return f"""{universe_cte(**universe)},
lv AS (SELECT unnest(range(10, 15)) AS zoom),
tc AS (SELECT u.geo, lv.zoom, substr(u.quadkey, 1, lv.zoom - 1) AS parent,
              substr(u.quadkey, 1, lv.zoom) AS tile, count(DISTINCT u.id) AS n
       FROM u, lv WHERE u.geo IS NOT NULL AND u.quadkey IS NOT NULL GROUP BY ALL),
pm AS (SELECT geo, zoom, parent, max(n) AS m FROM tc GROUP BY ALL),
dc AS (SELECT u.id,
              {maxes}
       FROM u CROSS JOIN lv LEFT JOIN pm
         ON pm.geo = u.geo AND pm.zoom = lv.zoom AND pm.parent = substr(u.quadkey, 1, lv.zoom - 1)
       GROUP BY u.id),
cz AS (SELECT id, {zoom} AS zoom FROM dc),
asg AS (SELECT u.*, cz.zoom, substr(u.quadkey, 1, cz.zoom) AS turf FROM u JOIN cz USING (id)),
nt AS (SELECT geo, turf, count(DISTINCT id) AS turf_size,
              row_number() OVER (PARTITION BY geo ORDER BY count(DISTINCT id) DESC,
                                 turf ASC NULLS LAST) AS rank
       FROM asg GROUP BY geo, turf),
nt2 AS (SELECT *, {_label('geo', 'rank')} AS list_number FROM nt),
sz AS (SELECT asg.*, nt2.turf_size FROM asg JOIN nt2
         ON asg.geo IS NOT DISTINCT FROM nt2.geo AND asg.turf IS NOT DISTINCT FROM nt2.turf)"""


def merge_cte(small: int = 10, rmin: int = 10, rmax: int = 40, keep: bool = False,
              **universe) -> str:
    """The cut, the brute-force nearest eligible neighbour, the merge and the final lists."""
    fallback = "sz.turf" if keep else "NULL"
    return f"""{cut_cte(**universe)},
qs AS (SELECT * FROM sz WHERE geo IS NOT NULL AND turf IS NOT NULL AND turf_size < {small}
         AND {_valid('lat', 'lon')}),
cs AS (SELECT * FROM sz WHERE geo IS NOT NULL AND turf IS NOT NULL
         AND turf_size BETWEEN {rmin} AND {rmax} AND {_valid('lat', 'lon')}),
ne AS (SELECT qs.id, cs.id AS neighbor_id, cs.turf AS neighbor_turf,
              {_dist_mm('qs.lat', 'qs.lon', 'cs.lat', 'cs.lon')} AS dist_mm
       FROM qs JOIN cs ON qs.geo = cs.geo AND qs.id <> cs.id
       QUALIFY row_number() OVER (PARTITION BY qs.id ORDER BY dist_mm, cs.id) = 1),
ms AS (SELECT sz.*, ne.neighbor_id, ne.neighbor_turf, ne.dist_mm,
              CASE WHEN sz.geo IS NULL OR sz.turf IS NULL OR sz.turf_size >= {small} THEN sz.turf
                   ELSE coalesce(ne.neighbor_turf, {fallback}) END AS final_turf
       FROM sz LEFT JOIN ne USING (id)),
ta AS (SELECT ms.id, ms.state, ms.city, ms.county, ms.zip, ms.address, ms.lat, ms.lon, ms.geo,
              ms.quadkey, ms.zoom, ms.turf, nt2.list_number, ms.final_turf
       FROM ms LEFT JOIN nt2 ON ms.geo = nt2.geo AND ms.turf = nt2.turf),
fn AS (SELECT geo, final_turf, count(DISTINCT id) AS final_turf_size,
              row_number() OVER (PARTITION BY geo ORDER BY count(DISTINCT id) DESC,
                                 final_turf ASC NULLS LAST) AS rank
       FROM ta GROUP BY geo, final_turf),
fl AS (SELECT ta.*, fn.final_turf_size, {_label('fn.geo', 'fn.rank')} AS final_list_number
       FROM ta LEFT JOIN fn ON ta.geo = fn.geo AND ta.final_turf = fn.final_turf)"""


_LAUNCH = f""",
tl AS (SELECT geo, turf AS tile, count(DISTINCT id) AS n,
              CAST(count(DISTINCT id) * pow(4.0, length(turf) - 14) AS DOUBLE) AS density
       FROM asg WHERE geo IS NOT NULL AND turf IS NOT NULL GROUP BY geo, turf),
xy AS (SELECT *, length(tile) AS z, {_tile_xy('tile', '% 2')} AS x, {_tile_xy('tile', '// 2')} AS y
       FROM tl),
lp AS (SELECT geo, tile, n, density,
              row_number() OVER (PARTITION BY geo ORDER BY density DESC, tile) AS rank,
              degrees(atan(sinh(pi() * (1 - 2 * (y + 0.5) / pow(2, z))))) AS lat,
              360 * (x + 0.5) / pow(2, z) - 180 AS lon
       FROM xy),
dr AS (SELECT id, geo, lat, lon FROM u WHERE {_valid('lat', 'lon')}),
nd AS (SELECT lp.geo, lp.tile, dr.id,
              row_number() OVER (PARTITION BY lp.geo, lp.tile ORDER BY
                  {_dist_mm('lp.lat', 'lp.lon', 'dr.lat', 'dr.lon')}, dr.id) AS door_rank,
              {_dist_mm('lp.lat', 'lp.lon', 'dr.lat', 'dr.lon')} AS dist_mm
       FROM lp JOIN dr ON lp.geo = dr.geo
       QUALIFY door_rank <= 40)"""

_LOCATED = f""",
v AS (SELECT * FROM u WHERE geo IS NOT NULL AND {_valid('lat', 'lon')}),
nn AS (SELECT a.id, a.geo, b.id AS neighbor_id,
              {_dist_mm('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS dist_mm
       FROM v a JOIN v b ON a.geo = b.geo AND a.id <> b.id
       QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY dist_mm, b.id) = 1)"""

_CENTROIDS = f""",
ct AS (SELECT geo, turf, count(DISTINCT id) AS turf_size,
              avg(CASE WHEN {_valid('lat', 'lon')} THEN lat END) AS lat,
              avg(CASE WHEN {_valid('lat', 'lon')} THEN lon END) AS lon
       FROM asg WHERE geo IS NOT NULL AND turf IS NOT NULL GROUP BY geo, turf),
mc AS (SELECT qs.id, ct.turf AS neighbor_turf
       FROM qs JOIN ct ON qs.geo = ct.geo AND ct.turf_size BETWEEN 10 AND 40 AND ct.lat IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY qs.id ORDER BY
           {_dist_mm('qs.lat', 'qs.lon', 'ct.lat', 'ct.lon')}, ct.turf) = 1),
mtc AS (SELECT sz.id, sz.geo, sz.turf, sz.turf_size,
               CASE WHEN sz.geo IS NULL OR sz.turf IS NULL OR sz.turf_size >= 10 THEN sz.turf
                    ELSE mc.neighbor_turf END AS final_turf
        FROM sz LEFT JOIN mc USING (id))"""

_FINAL_COLS = ("id, state, city, county, zip, address, lat, lon, geo, quadkey, "
               "CAST(zoom AS INTEGER) AS zoom, turf, list_number, final_turf, final_turf_size, "
               "final_list_number")
_TARGET_COLS = ("id, first_name, last_name, state, city, county, county_code, house_district, "
                "zip, address, address_latitude, address_longitude, support_score, "
                "registration_status, target_kind, updated_at")

# Recut inputs: removals first, then each added id's latest row; added ids keyed
# from their own coordinates.
_CHANGED_TARGETS = f"""(SELECT {_TARGET_COLS} FROM (
      SELECT * FROM targets QUALIFY row_number() OVER (PARTITION BY id) = 1) b
    WHERE id NOT IN (SELECT id FROM target_removals)
      AND id NOT IN (SELECT id FROM target_additions)
    UNION ALL
    SELECT {_TARGET_COLS} FROM target_additions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY added_at DESC, loaded_at DESC) = 1)"""
_CHANGED_KEYS = f"""SELECT id, substr(quadkey, 1, 14) AS quadkey FROM person_quadkeys
      WHERE regexp_full_match(quadkey, '[0-3]+') AND length(quadkey) >= 14
        AND id NOT IN (SELECT id FROM target_additions)
      QUALIFY row_number() OVER (PARTITION BY id) = 1
    UNION ALL
    SELECT id, {_quadkey('address_latitude', 'address_longitude', 14)} FROM target_additions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY added_at DESC, loaded_at DESC) = 1"""

_UPSERT = """
WITH ev AS (
  SELECT DISTINCT id, updated_at AS t, 0 AS kind, CAST(NULL AS TIMESTAMPTZ) AS loaded,
         first_name, last_name, state, city, county, county_code, house_district, zip, address,
         address_latitude, address_longitude, support_score, registration_status, target_kind,
         updated_at FROM targets
  UNION ALL
  SELECT DISTINCT id, added_at, 1, loaded_at, first_name, last_name, state, city, county,
         county_code, house_district, zip, address, address_latitude, address_longitude,
         support_score, registration_status, target_kind, updated_at FROM target_additions
  UNION ALL
  SELECT DISTINCT id, removed_at, 2, loaded_at, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM target_removals),
w AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY t DESC, kind DESC, loaded DESC NULLS LAST) = 1)
SELECT id, first_name, last_name, state, city, county, county_code, house_district, zip, address,
       address_latitude, address_longitude, support_score, registration_status, target_kind,
       updated_at
FROM w WHERE kind <> 2"""

BUILD_UNIVERSE_SQL = f"WITH {universe_cte()} SELECT id, geo, name, lat, lon, quadkey FROM u"

BUILD_FILTERED_UNIVERSE_SQL = (f"WITH {universe_cte(where=_ACTIVE)} "
                               "SELECT id, geo, name, lat, lon, quadkey FROM u")

WITH_QUADKEY_SQL = f"""WITH {universe_cte()}
SELECT id, {_quadkey('address_latitude', 'address_longitude', 14)} AS quadkey FROM t"""

COMPUTE_TARGET_KEYS_SQL = f"""WITH {universe_cte()}
SELECT id, {_quadkey('address_latitude', 'address_longitude', 18)} AS quadkey FROM t"""

TILE_COUNTS_SQL = f"WITH {cut_cte()} SELECT geo, CAST(zoom AS INTEGER) AS zoom, parent, tile, n FROM tc"

DENSEST_CHILD_SQL = f"WITH {cut_cte()} SELECT * FROM dc"

CHOOSE_ZOOM_SQL = f"WITH {cut_cte()} SELECT id, CAST(zoom AS INTEGER) AS zoom FROM cz"

ASSIGN_TURFS_SQL = (f"WITH {cut_cte()} SELECT id, geo, quadkey, CAST(zoom AS INTEGER) AS zoom, "
                    "turf FROM asg")

CUT_TURFS_SQL = (f"WITH {cut_cte()} SELECT id, name, state, city, county, zip, address, geo, lat, "
                 "lon, quadkey, CAST(zoom AS INTEGER) AS zoom, turf FROM asg")

CUT_TURFS_PER_LEVEL_THRESHOLDS_SQL = (
    f"WITH {cut_cte({10: 40, 11: 30, 12: 25, 13: 20, 14: 15})} "
    "SELECT id, geo, CAST(zoom AS INTEGER) AS zoom, turf FROM asg")

NUMBER_TURFS_SQL = f"WITH {cut_cte()} SELECT geo, turf, turf_size, rank, list_number FROM nt2"

QUADTREE_CUT_BY_TOTAL_SQL = f"""WITH {universe_cte()},
zl AS (SELECT unnest(range(9, 15)) AS zoom),
c AS (SELECT geo, zl.zoom, substr(quadkey, 1, zl.zoom) AS tile, count(DISTINCT id) AS n
      FROM u, zl WHERE geo IS NOT NULL AND quadkey IS NOT NULL GROUP BY ALL),
z AS (SELECT u.id, min(CASE WHEN c.n <= 20 THEN c.zoom END) AS zoom
      FROM u JOIN zl ON TRUE JOIN c ON c.geo = u.geo AND c.zoom = zl.zoom
                                   AND c.tile = substr(u.quadkey, 1, zl.zoom)
      GROUP BY u.id)
SELECT u.id, u.geo,
       CAST(CASE WHEN u.geo IS NULL OR u.quadkey IS NULL THEN 9 ELSE coalesce(z.zoom, 14) END
            AS INTEGER) AS zoom,
       substr(u.quadkey, 1, CASE WHEN u.geo IS NULL OR u.quadkey IS NULL THEN 9
                                 ELSE coalesce(z.zoom, 14) END) AS turf
FROM u LEFT JOIN z USING (id)"""

ZOOM_PROFILE_SQL = f"""WITH {universe_cte()},
zl AS (SELECT unnest(range(9, 15)) AS zoom),
pt AS (SELECT zl.zoom, substr(u.quadkey, 1, zl.zoom) AS tile, count(DISTINCT u.id) AS n
       FROM u, zl WHERE u.quadkey IS NOT NULL GROUP BY ALL)
SELECT CAST(zoom AS INTEGER) AS zoom, count(*) AS tiles, min(n) AS min_n, max(n) AS max_n,
       count(*) FILTER (WHERE n < 10) AS below,
       count(*) FILTER (WHERE n BETWEEN 10 AND 20) AS within,
       count(*) FILTER (WHERE n > 20) AS above
FROM pt GROUP BY zoom"""

ZOOM_PROFILE_BY_GEO_SQL = f"""WITH {universe_cte()},
zl AS (SELECT unnest(range(9, 15)) AS zoom),
pt AS (SELECT u.geo, zl.zoom, substr(u.quadkey, 1, zl.zoom) AS tile, count(DISTINCT u.id) AS n
       FROM u, zl WHERE u.quadkey IS NOT NULL AND u.geo IS NOT NULL GROUP BY ALL)
SELECT geo, CAST(zoom AS INTEGER) AS zoom, count(*) AS tiles, min(n) AS min_n, max(n) AS max_n,
       count(*) FILTER (WHERE n < 10) AS below,
       count(*) FILTER (WHERE n BETWEEN 10 AND 20) AS within,
       count(*) FILTER (WHERE n > 20) AS above
FROM pt GROUP BY geo, zoom"""

SPLIT_THRESHOLD_SWEEP_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST({s} AS INTEGER) AS split_at, count(*) AS turfs, max(size) AS largest,
       count(*) FILTER (WHERE size < 10) AS small_turfs,
       coalesce(sum(size) FILTER (WHERE size < 10), 0) AS in_small
FROM (WITH {cut_cte({L: s for L in range(10, 15)})}
      SELECT geo, turf, count(DISTINCT id) AS size FROM asg
      WHERE geo IS NOT NULL AND turf IS NOT NULL GROUP BY geo, turf)"""
    for s in (10, 15, 20, 25, 30, 40))

DENSEST_TILES_PER_GEO_SQL = f"""WITH {universe_cte()}
SELECT geo, quadkey AS tile, count(DISTINCT id) AS n,
       row_number() OVER (PARTITION BY geo ORDER BY count(DISTINCT id) DESC, quadkey) AS rank
FROM u WHERE geo IS NOT NULL AND quadkey IS NOT NULL GROUP BY geo, quadkey
QUALIFY rank <= 10"""

TURF_TILE_BOUNDS_SQL = f"""WITH {cut_cte()},
b AS (SELECT DISTINCT geo, turf FROM asg WHERE geo IS NOT NULL AND turf IS NOT NULL),
xy AS (SELECT geo, turf, pow(2, length(turf)) AS n, {_tile_xy('turf', '% 2')} AS x,
              {_tile_xy('turf', '// 2')} AS y FROM b)
SELECT geo, turf, degrees(atan(sinh(pi() * (1 - 2 * y / n)))) AS north,
       degrees(atan(sinh(pi() * (1 - 2 * (y + 1) / n)))) AS south,
       360 * (x + 1) / n - 180 AS east, 360 * x / n - 180 AS west
FROM xy"""

UNSPLITTABLE_ADDRESSES_SQL = f"""WITH {universe_cte()}
SELECT geo, lat, lon, count(DISTINCT id) AS n, count(DISTINCT address) AS addresses
FROM u WHERE geo IS NOT NULL AND {_valid('lat', 'lon')}
GROUP BY geo, lat, lon HAVING count(DISTINCT id) >= 20"""

LAUNCH_POINTS_SQL = f"WITH {cut_cte()}{_LAUNCH} SELECT geo, tile, n, density, rank, lat, lon FROM lp"

LAUNCH_POINTS_TOP_N_SQL = (f"WITH {cut_cte()}{_LAUNCH} "
                           "SELECT geo, tile, n, density, rank, lat, lon FROM lp WHERE rank <= 5")

NEAREST_DOORS_SQL = f"WITH {cut_cte()}{_LAUNCH} SELECT geo, tile, id, door_rank, dist_mm FROM nd"

WALK_LIST_OVERLAP_SQL = f"""WITH {cut_cte()}{_LAUNCH}
SELECT geo, id, count(*) AS list_count, min(door_rank) AS best_rank
FROM nd GROUP BY geo, id HAVING count(*) >= 2"""

WALK_LIST_RADIUS_SQL = f"""WITH {cut_cte()}{_LAUNCH}
SELECT geo, tile, count(*) AS doors, min(dist_mm) AS nearest_mm, max(dist_mm) AS farthest_mm
FROM nd GROUP BY geo, tile"""

LAUNCH_WALK_LISTS_SQL = f"""WITH {cut_cte()}{_LAUNCH}
SELECT nd.geo, nd.tile, lp.rank AS point_rank, nd.door_rank, nd.id, u.name, u.address, nd.dist_mm
FROM nd JOIN lp ON nd.geo = lp.geo AND nd.tile = lp.tile JOIN u ON u.id = nd.id
WHERE lp.rank <= 10"""

STAGING_WALK_LISTS_SQL = f"""WITH {universe_cte()},
s AS (SELECT * FROM staging_locations WHERE county_code IS NOT NULL
        AND {_valid('latitude', 'longitude')}),
dr AS (SELECT id, geo, lat, lon FROM u WHERE {_valid('lat', 'lon')})
SELECT s.location_id,
       row_number() OVER (PARTITION BY s.location_id ORDER BY
           {_dist_mm('s.latitude', 's.longitude', 'dr.lat', 'dr.lon')}, dr.id) AS door_rank,
       dr.id, {_dist_mm('s.latitude', 's.longitude', 'dr.lat', 'dr.lon')} AS dist_mm
FROM s JOIN dr ON dr.geo = s.county_code
QUALIFY door_rank <= 40"""

NEAREST_NEIGHBOR_DISTANCE_SQL = f"WITH {universe_cte()}{_LOCATED} SELECT * FROM nn"

ISOLATED_TARGETS_SQL = f"""WITH {universe_cte()}{_LOCATED}
SELECT v.id, v.geo, nn.dist_mm FROM v LEFT JOIN nn USING (id)
WHERE nn.dist_mm IS NULL OR nn.dist_mm > 2000000"""

NEAREST_STAGING_LOCATION_SQL = f"""WITH {universe_cte()},
v AS (SELECT * FROM u WHERE geo IS NOT NULL AND {_valid('lat', 'lon')}),
s AS (SELECT * FROM staging_locations WHERE county_code IS NOT NULL
        AND {_valid('latitude', 'longitude')})
SELECT v.id, v.geo, s.location_id,
       {_dist_mm('v.lat', 'v.lon', 's.latitude', 's.longitude')} AS dist_mm
FROM v JOIN s ON v.geo = s.county_code
QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY dist_mm, s.location_id) = 1"""

NEAREST_ELIGIBLE_SQL = f"WITH {merge_cte()} SELECT id, neighbor_id, neighbor_turf, dist_mm FROM ne"

MERGE_SMALL_TURFS_SQL = f"WITH {merge_cte()} SELECT id, geo, turf, turf_size, final_turf FROM ms"

MERGE_SMALL_TURFS_KEEP_SQL = (f"WITH {merge_cte(keep=True)} "
                              "SELECT id, geo, turf, turf_size, final_turf FROM ms")

MERGE_MOVES_SQL = f"""WITH {merge_cte()}
SELECT id, geo, turf AS from_turf, final_turf AS to_turf, neighbor_id, dist_mm
FROM ms WHERE geo IS NOT NULL AND turf IS NOT NULL AND turf_size < 10"""

TURF_CENTROIDS_SQL = f"WITH {merge_cte()}{_CENTROIDS} SELECT * FROM ct"

MERGE_TO_CENTROIDS_SQL = f"WITH {merge_cte()}{_CENTROIDS} SELECT * FROM mtc"

MERGE_METHOD_DIFF_SQL = f"""WITH {merge_cte()}{_CENTROIDS}
SELECT ms.id, ms.geo, ms.turf, ms.final_turf AS final_turf_nearest,
       mtc.final_turf AS final_turf_centroid
FROM ms JOIN mtc USING (id) WHERE ms.final_turf IS DISTINCT FROM mtc.final_turf"""

TURF_ASSIGNMENTS_SQL = (f"WITH {merge_cte()} SELECT id, state, city, county, zip, address, lat, "
                        "lon, geo, quadkey, CAST(zoom AS INTEGER) AS zoom, turf, list_number, "
                        "final_turf FROM ta")

FINAL_LISTS_SQL = f"WITH {merge_cte()} SELECT {_FINAL_COLS} FROM fl"

FILTERED_TURF_RUN_SQL = f"WITH {merge_cte(where=_ACTIVE)} SELECT {_FINAL_COLS} FROM fl"

TURFS_BY_HOUSE_DISTRICT_SQL = (f"WITH {merge_cte(geo='house_district')} "
                               f"SELECT {_FINAL_COLS} FROM fl")

EXPORT_LISTS_BY_GEO_SQL = (f"WITH {merge_cte()} SELECT {_FINAL_COLS} FROM fl "
                           "WHERE final_list_number IS NOT NULL")

RETURF_WITH_CHANGES_SQL = (
    f"WITH {merge_cte(targets=_CHANGED_TARGETS, keys=_CHANGED_KEYS)} SELECT {_FINAL_COLS} FROM fl")

RETURF_DIFF_SQL = f"""WITH
b AS (WITH {merge_cte()} SELECT * FROM fl),
a AS (WITH {merge_cte(targets=_CHANGED_TARGETS, keys=_CHANGED_KEYS)} SELECT * FROM fl),
j AS (SELECT coalesce(b.id, a.id) AS id, b.id IS NOT NULL AS in_b, a.id IS NOT NULL AS in_a,
             b.geo AS geo_before, a.geo AS geo_after, b.final_turf AS tb, a.final_turf AS tf,
             b.final_list_number AS list_before, a.final_list_number AS list_after
      FROM b FULL OUTER JOIN a ON a.id = b.id),
c AS (SELECT *, CASE WHEN NOT in_b THEN 'added' WHEN NOT in_a THEN 'removed'
                     WHEN geo_before IS DISTINCT FROM geo_after OR tb IS DISTINCT FROM tf THEN 'moved'
                     WHEN list_before IS DISTINCT FROM list_after THEN 'relabelled' END AS change
      FROM j)
SELECT id, change, geo_before, geo_after, list_before, list_after FROM c WHERE change IS NOT NULL"""

TURF_SIZE_SUMMARY_SQL = f"""WITH {merge_cte()},
cs1 AS (SELECT geo, turf, count(DISTINCT id) AS s FROM fl
        WHERE geo IS NOT NULL AND turf IS NOT NULL GROUP BY ALL),
fs1 AS (SELECT geo, final_turf, count(DISTINCT id) AS s FROM fl
        WHERE geo IS NOT NULL AND final_turf IS NOT NULL GROUP BY ALL),
g AS (SELECT geo, count(DISTINCT id) AS targets,
             count(*) FILTER (WHERE final_turf IS NULL) AS unlisted
      FROM fl WHERE geo IS NOT NULL GROUP BY geo)
SELECT g.geo, g.targets,
       (SELECT count(*) FROM cs1 WHERE cs1.geo = g.geo) AS turfs_cut,
       (SELECT count(*) FROM fs1 WHERE fs1.geo = g.geo) AS turfs_final,
       (SELECT min(s) FROM cs1 WHERE cs1.geo = g.geo) AS min_cut,
       (SELECT max(s) FROM cs1 WHERE cs1.geo = g.geo) AS max_cut,
       (SELECT min(s) FROM fs1 WHERE fs1.geo = g.geo) AS min_final,
       (SELECT max(s) FROM fs1 WHERE fs1.geo = g.geo) AS max_final,
       g.unlisted
FROM g"""

TURF_SIZE_HISTOGRAM_SQL = f"""WITH {merge_cte()},
s AS (SELECT 'cut' AS stage, count(DISTINCT id) AS size FROM fl
      WHERE geo IS NOT NULL AND turf IS NOT NULL GROUP BY geo, turf
      UNION ALL
      SELECT 'final', count(DISTINCT id) FROM fl
      WHERE geo IS NOT NULL AND final_turf IS NOT NULL GROUP BY geo, final_turf)
SELECT stage, size, count(*) AS turfs, count(*) * size AS targets FROM s GROUP BY stage, size"""

SMALL_TURF_REPORT_SQL = f"""WITH {merge_cte()}
SELECT geo, turf, any_value(turf_size) AS turf_size,
       count(*) FILTER (WHERE final_turf IS NOT NULL AND final_turf <> turf) AS moved,
       count(*) FILTER (WHERE final_turf = turf) AS stayed,
       count(*) FILTER (WHERE final_turf IS NULL) AS unlisted,
       count(DISTINCT final_turf) FILTER (WHERE final_turf <> turf) AS recipients
FROM ms WHERE geo IS NOT NULL AND turf IS NOT NULL AND turf_size < 10 GROUP BY geo, turf"""

UNLISTED_TARGETS_SQL = f"""WITH {merge_cte()}
SELECT id, geo, CASE WHEN quadkey IS NULL THEN 'no_key' WHEN geo IS NULL THEN 'no_geo'
                     ELSE 'no_recipient' END AS reason
FROM fl WHERE final_list_number IS NULL"""

OVERSIZED_TURFS_SQL = f"""WITH {merge_cte()}
SELECT geo, final_turf, count(DISTINCT id) AS final_turf_size,
       CAST(length(final_turf) AS INTEGER) AS zoom,
       count(*) FILTER (WHERE turf IS DISTINCT FROM final_turf) AS received,
       count(DISTINCT id) - count(*) FILTER (WHERE turf IS DISTINCT FROM final_turf) AS first_size
FROM fl WHERE geo IS NOT NULL AND final_turf IS NOT NULL
GROUP BY geo, final_turf HAVING count(DISTINCT id) > 40"""

TURF_EXTENTS_SQL = f"""WITH {merge_cte()},
e AS (SELECT geo, final_turf, count(DISTINCT id) AS members, min(lat) AS min_lat,
             max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
      FROM fl WHERE geo IS NOT NULL AND final_turf IS NOT NULL AND {_valid('lat', 'lon')}
      GROUP BY geo, final_turf)
SELECT *, {_dist_mm('min_lat', 'min_lon', 'max_lat', 'max_lon')} AS diagonal_mm FROM e"""

TURF_SPREAD_SQL = f"""WITH {merge_cte()},
m AS (SELECT geo, final_turf, lat, lon FROM fl
      WHERE geo IS NOT NULL AND final_turf IS NOT NULL AND {_valid('lat', 'lon')}),
c AS (SELECT geo, final_turf, count(*) AS members, avg(lat) AS c_lat, avg(lon) AS c_lon
      FROM m GROUP BY ALL)
SELECT c.geo, c.final_turf, c.members, c.c_lat AS lat, c.c_lon AS lon,
       avg({_metres('m.lat', 'm.lon', 'c.c_lat', 'c.c_lon')}) AS mean_m,
       max({_metres('m.lat', 'm.lon', 'c.c_lat', 'c.c_lon')}) AS max_m
FROM c JOIN m ON m.geo = c.geo AND m.final_turf = c.final_turf
GROUP BY c.geo, c.final_turf, c.members, c.c_lat, c.c_lon"""

GEO_COVERAGE_SQL = f"""WITH {merge_cte()}
SELECT geo, count(DISTINCT id) AS targets,
       count(*) FILTER (WHERE quadkey IS NOT NULL) AS keyed,
       count(*) FILTER (WHERE {_valid('lat', 'lon')}) AS located,
       count(*) FILTER (WHERE final_list_number IS NOT NULL) AS listed,
       count(DISTINCT final_list_number) AS lists
FROM fl GROUP BY geo"""

MERGE_PARAMETER_SWEEP_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST({a} AS INTEGER) AS small_below, CAST({b} AS INTEGER) AS recipient_min,
       CAST({c} AS INTEGER) AS recipient_max, * FROM (
  WITH {merge_cte(small=a, rmin=b, rmax=c)},
  f AS (SELECT geo, final_turf, count(DISTINCT id) AS s FROM ms
        WHERE geo IS NOT NULL AND final_turf IS NOT NULL GROUP BY ALL)
  SELECT (SELECT count(*) FROM ms WHERE final_turf IS NOT NULL AND final_turf <> turf) AS moved,
         (SELECT count(*) FROM ms WHERE geo IS NOT NULL AND turf IS NOT NULL
              AND turf_size < {a} AND final_turf IS NULL) AS unlisted,
         (SELECT count(*) FROM f) AS final_turfs,
         (SELECT count(*) FROM f WHERE s > {c}) AS over_max)"""
    for a, b, c in ((5, 5, 40), (10, 10, 40), (10, 10, 60), (15, 15, 60)))

KEY_COORDINATE_MISMATCH_SQL = f"""WITH {universe_cte()},
m AS (SELECT u.id, u.quadkey AS stored_key,
             {_quadkey('u.lat', 'u.lon', 14)} AS computed_key FROM u WHERE u.quadkey IS NOT NULL),
src AS (SELECT id, geocode_source FROM person_quadkeys
        QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT m.id, src.geocode_source, m.stored_key, m.computed_key,
       CAST(list_sum(list_transform(range(1, 14), lambda i:
           CASE WHEN substr(m.stored_key, 1, i) = substr(m.computed_key, 1, i) THEN 1 ELSE 0 END))
            AS INTEGER) AS common_len
FROM m LEFT JOIN src USING (id)
WHERE m.computed_key IS NOT NULL AND m.stored_key <> m.computed_key"""

DUPLICATE_TARGET_REPORT_SQL = """
SELECT id, count(*) AS copies FROM targets GROUP BY id HAVING count(*) > 1"""

INVALID_PERSON_QUADKEYS_SQL = """
WITH k AS (SELECT * FROM person_quadkeys QUALIFY row_number() OVER (PARTITION BY id) = 1),
j AS (SELECT k.id, k.quadkey, k.id IN (SELECT id FROM targets) AS has_target FROM k)
SELECT id, quadkey,
       CASE WHEN quadkey IS NULL THEN 'null_key'
            WHEN NOT regexp_full_match(quadkey, '[0-3]+') THEN 'bad_character'
            WHEN length(quadkey) < 14 THEN 'too_short'
            WHEN NOT has_target THEN 'no_target' END AS problem,
       has_target
FROM j WHERE problem IS NOT NULL"""

INGEST_TARGETS_SQL = f"""
SELECT *, CASE WHEN address_latitude IS NULL OR address_longitude IS NULL THEN 'missing_coordinates'
               WHEN NOT {_valid('address_latitude', 'address_longitude')} THEN 'bad_coordinates'
               WHEN county_code IS NULL THEN 'missing_geo' END AS issue
FROM targets QUALIFY row_number() OVER (PARTITION BY id) = 1"""

INGEST_PERSON_QUADKEYS_SQL = """
SELECT *, coalesce(regexp_full_match(quadkey, '[0-3]+') AND length(quadkey) >= 14, false)
          AS key_valid
FROM person_quadkeys QUALIFY row_number() OVER (PARTITION BY id) = 1"""

VALIDATE_TARGETS_SQL = f"""
WITH p AS (SELECT id, count(*) > 1 AS repeated_row,
                  bool_or(address_latitude IS NULL OR address_longitude IS NULL) AS missing_coordinates,
                  bool_or(address_latitude IS NOT NULL AND address_longitude IS NOT NULL
                          AND NOT {_valid('address_latitude', 'address_longitude')}) AS bad_coordinates,
                  bool_or(county_code IS NULL) AS missing_geo,
                  bool_or(address IS NULL) AS missing_address,
                  bool_or(last_name IS NULL) AS missing_name
           FROM targets GROUP BY id)
SELECT 'repeated_row' AS "check", count(*) FILTER (WHERE repeated_row) AS ids FROM p
UNION ALL SELECT 'missing_coordinates', count(*) FILTER (WHERE missing_coordinates) FROM p
UNION ALL SELECT 'bad_coordinates', count(*) FILTER (WHERE bad_coordinates) FROM p
UNION ALL SELECT 'missing_geo', count(*) FILTER (WHERE missing_geo) FROM p
UNION ALL SELECT 'missing_address', count(*) FILTER (WHERE missing_address) FROM p
UNION ALL SELECT 'missing_name', count(*) FILTER (WHERE missing_name) FROM p"""

UPSERT_TARGET_CHANGES_SQL = _UPSERT

STREAM_ACTIVE_TARGETS_PER_GEO_SQL = f"""WITH cur AS ({_UPSERT})
SELECT county_code, count(DISTINCT id) AS active FROM cur GROUP BY county_code"""

STREAM_TILE_COUNTS_SQL = f"""WITH cur AS ({_UPSERT}),
k AS (SELECT id, county_code AS geo,
             {_quadkey('address_latitude', 'address_longitude', 14)} AS tile FROM cur)
SELECT geo, tile, count(DISTINCT id) AS n FROM k
WHERE geo IS NOT NULL AND tile IS NOT NULL GROUP BY geo, tile"""

STREAM_KEY_NEW_TARGETS_SQL = f"""
SELECT id, added_at, loaded_at, {_quadkey('address_latitude', 'address_longitude', 18)} AS quadkey
FROM target_additions QUALIFY row_number() OVER (PARTITION BY id, added_at) = 1"""

STREAM_ADDITIONS_PER_GEO_DAY_SQL = """
WITH a AS (SELECT * FROM target_additions QUALIFY row_number() OVER (PARTITION BY id, added_at) = 1)
SELECT county_code, CAST(added_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS additions,
       count(*) FILTER (WHERE loaded_at > added_at + INTERVAL 24 HOURS) AS late
FROM a GROUP BY ALL"""

STREAM_ASSIGN_NEW_TARGETS_SQL = f"""WITH {cut_cte()},
a AS (SELECT id, added_at, county_code AS geo,
             {_quadkey('address_latitude', 'address_longitude', 14)} AS quadkey
      FROM target_additions QUALIFY row_number() OVER (PARTITION BY id, added_at) = 1),
r AS (SELECT * FROM nt2 WHERE geo IS NOT NULL AND turf IS NOT NULL)
SELECT a.id, a.added_at, a.geo, a.quadkey, r.turf, r.list_number
FROM a LEFT JOIN r ON r.geo = a.geo AND starts_with(a.quadkey, r.turf)"""


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    return {
        "build_universe": BUILD_UNIVERSE_SQL,
        "build_filtered_universe": BUILD_FILTERED_UNIVERSE_SQL,
        "with_quadkey": WITH_QUADKEY_SQL,
        "compute_target_keys": COMPUTE_TARGET_KEYS_SQL,
        "tile_counts": TILE_COUNTS_SQL,
        "densest_child": DENSEST_CHILD_SQL,
        "choose_zoom": CHOOSE_ZOOM_SQL,
        "assign_turfs": ASSIGN_TURFS_SQL,
        "cut_turfs": CUT_TURFS_SQL,
        "cut_turfs_per_level_thresholds": CUT_TURFS_PER_LEVEL_THRESHOLDS_SQL,
        "number_turfs": NUMBER_TURFS_SQL,
        "quadtree_cut_by_total": QUADTREE_CUT_BY_TOTAL_SQL,
        "zoom_profile": ZOOM_PROFILE_SQL,
        "zoom_profile_by_geo": ZOOM_PROFILE_BY_GEO_SQL,
        "split_threshold_sweep": SPLIT_THRESHOLD_SWEEP_SQL,
        "densest_tiles_per_geo": DENSEST_TILES_PER_GEO_SQL,
        "turf_tile_bounds": TURF_TILE_BOUNDS_SQL,
        "unsplittable_addresses": UNSPLITTABLE_ADDRESSES_SQL,
        "launch_points": LAUNCH_POINTS_SQL,
        "launch_points_top_n": LAUNCH_POINTS_TOP_N_SQL,
        "nearest_doors": NEAREST_DOORS_SQL,
        "approx_nearest_doors": NEAREST_DOORS_SQL,
        "walk_list_overlap": WALK_LIST_OVERLAP_SQL,
        "walk_list_radius": WALK_LIST_RADIUS_SQL,
        "launch_walk_lists": LAUNCH_WALK_LISTS_SQL,
        "staging_walk_lists": STAGING_WALK_LISTS_SQL,
        "nearest_neighbor_distance": NEAREST_NEIGHBOR_DISTANCE_SQL,
        "isolated_targets": ISOLATED_TARGETS_SQL,
        "nearest_staging_location": NEAREST_STAGING_LOCATION_SQL,
        "nearest_eligible": NEAREST_ELIGIBLE_SQL,
        "merge_small_turfs": MERGE_SMALL_TURFS_SQL,
        "merge_small_turfs_keep": MERGE_SMALL_TURFS_KEEP_SQL,
        "merge_moves": MERGE_MOVES_SQL,
        "turf_centroids": TURF_CENTROIDS_SQL,
        "merge_to_centroids": MERGE_TO_CENTROIDS_SQL,
        "merge_method_diff": MERGE_METHOD_DIFF_SQL,
        "turf_assignments": TURF_ASSIGNMENTS_SQL,
        "merge_turfs": TURF_ASSIGNMENTS_SQL,
        "final_lists": FINAL_LISTS_SQL,
        "turf_full_run": FINAL_LISTS_SQL,
        "number_final_lists": FINAL_LISTS_SQL,
        "filtered_turf_run": FILTERED_TURF_RUN_SQL,
        "turfs_by_house_district": TURFS_BY_HOUSE_DISTRICT_SQL,
        "export_lists_by_geo": EXPORT_LISTS_BY_GEO_SQL,
        "returf_with_changes": RETURF_WITH_CHANGES_SQL,
        "returf_diff": RETURF_DIFF_SQL,
        "turf_size_summary": TURF_SIZE_SUMMARY_SQL,
        "turf_size_histogram": TURF_SIZE_HISTOGRAM_SQL,
        "small_turf_report": SMALL_TURF_REPORT_SQL,
        "unlisted_targets": UNLISTED_TARGETS_SQL,
        "oversized_turfs": OVERSIZED_TURFS_SQL,
        "turf_extents": TURF_EXTENTS_SQL,
        "turf_spread": TURF_SPREAD_SQL,
        "geo_coverage": GEO_COVERAGE_SQL,
        "merge_parameter_sweep": MERGE_PARAMETER_SWEEP_SQL,
        "key_coordinate_mismatch": KEY_COORDINATE_MISMATCH_SQL,
        "duplicate_target_report": DUPLICATE_TARGET_REPORT_SQL,
        "invalid_person_quadkeys": INVALID_PERSON_QUADKEYS_SQL,
        "ingest_targets": INGEST_TARGETS_SQL,
        "ingest_person_quadkeys": INGEST_PERSON_QUADKEYS_SQL,
        "validate_targets": VALIDATE_TARGETS_SQL,
        "upsert_target_changes": UPSERT_TARGET_CHANGES_SQL,
        "stream_upsert_target_changes": UPSERT_TARGET_CHANGES_SQL,
        "stream_active_targets_per_geo": STREAM_ACTIVE_TARGETS_PER_GEO_SQL,
        "stream_tile_counts": STREAM_TILE_COUNTS_SQL,
        "stream_key_new_targets": STREAM_KEY_NEW_TARGETS_SQL,
        "stream_additions_per_geo_day": STREAM_ADDITIONS_PER_GEO_DAY_SQL,
        "stream_assign_new_targets": STREAM_ASSIGN_NEW_TARGETS_SQL,
    }
