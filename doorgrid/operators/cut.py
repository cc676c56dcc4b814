"""The density-adaptive cut.

Every record gets a turf: a prefix of its tile key, long where targets are
dense and short where they are sparse. A level ``L`` is used when the densest
*child* tile of the record's level ``L - 1`` parent holds at least the split
threshold, so a lone record follows a dense sibling; the deepest such level
wins and ``min_zoom`` is the fallback.

All level work runs on the table of finest tiles, not on targets: targets are
counted once per ``(geo, finest tile)`` with a map-side partial aggregate, the
counts are summed up the levels, the densest child is taken per parent, and a
zoom is chosen per finest tile. Only that small table is joined back to the
targets, once. This replaces a five-way join of every record against every
level.

The universe must hold one row per id (``build_universe`` guarantees it), so
counting rows counts distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.params import TurfParams


def finest_tiles(universe: DataFrame) -> DataFrame:
    """``(geo, quadkey, n)``: targets per finest tile, keyed rows with a geo only."""
    return (
        universe.where(F.col("geo").isNotNull() & F.col("quadkey").isNotNull())
        .groupBy("geo", "quadkey")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _levels(tiles: DataFrame, levels: list[int]) -> DataFrame:
    """One row per finest tile and level, with the level's tile and its parent."""
    lv = F.explode(F.array(*[F.lit(v) for v in levels])).alias("zoom")
    return tiles.select("*", lv).select(
        "*",
        F.expr("substring(quadkey, 1, zoom)").alias("tile"),
        F.expr("substring(quadkey, 1, zoom - 1)").alias("parent"),
    )


def tile_counts_from_tiles(tiles: DataFrame, levels: list[int]) -> DataFrame:
    """``(geo, zoom, parent, tile, n)`` for every occupied child tile."""
    return (
        _levels(tiles, levels)
        .groupBy("geo", "zoom", "tile", "parent")
        .agg(F.sum("n").cast("long").alias("n"))
        .select("geo", F.col("zoom").cast("int").alias("zoom"), "parent", "tile", "n")
    )


def tile_counts(universe: DataFrame, params: TurfParams = TurfParams()) -> DataFrame:
    """Distinct targets in each child tile for every parent/child level pair, per area."""
    return tile_counts_from_tiles(finest_tiles(universe), params.levels)


def densest_by_tile(universe: DataFrame, params: TurfParams = TurfParams()) -> DataFrame:
    """``(geo, quadkey, max_L ...)``: for each finest tile and level ``L``, the
    largest count among the level-``L`` children of its level ``L - 1`` parent."""
    tiles = finest_tiles(universe)
    counts = tile_counts_from_tiles(tiles, params.levels)
    parent_max = counts.groupBy("geo", "zoom", "parent").agg(F.max("n").alias("m"))
    per_level = _levels(tiles, params.levels).select(
        "geo", "quadkey", F.col("zoom").cast("int").alias("zoom"), "parent"
    )
    joined = per_level.join(parent_max, ["geo", "zoom", "parent"], "inner")
    return joined.groupBy("geo", "quadkey").agg(
        *[F.max(F.when(F.col("zoom") == L, F.col("m"))).alias(f"max_{L}") for L in params.levels]
    )


def choose_zoom_by_tile(densest: DataFrame, params: TurfParams = TurfParams()) -> DataFrame:
    """``(geo, quadkey, zoom)``: the deepest level whose densest child reaches
    its threshold, else ``min_zoom``. Testing from the deepest level down and
    taking the first true one is the same as taking the largest true level."""
    deepest = F.greatest(
        *[F.when(F.col(f"max_{L}") >= params.threshold(L), F.lit(L)) for L in params.levels]
    )
    return densest.select(
        "geo", "quadkey", F.coalesce(deepest, F.lit(params.min_zoom)).cast("int").alias("zoom")
    )


def assign_turfs(universe: DataFrame, params: TurfParams = TurfParams()) -> DataFrame:
    """The universe plus ``zoom`` and ``turf = quadkey[:zoom]``.

    Records without a key or area fall back to ``min_zoom``; without a key the
    turf is NULL. A turf is identified by ``(geo, turf)``.
    """
    zooms = choose_zoom_by_tile(densest_by_tile(universe, params), params)
    out = universe.join(zooms, ["geo", "quadkey"], "left")
    zoom = F.coalesce(F.col("zoom"), F.lit(params.min_zoom)).cast("int")
    return out.withColumn("zoom", zoom).withColumn(
        "turf", F.expr("substring(quadkey, 1, zoom)")
    )


def densest_child(universe: DataFrame, params: TurfParams = TurfParams()) -> DataFrame:
    """``(id, max_L ...)`` for every record; all NULL without a key or area."""
    dens = densest_by_tile(universe, params)
    cols = [f"max_{L}" for L in params.levels]
    return universe.select("id", "geo", "quadkey").join(dens, ["geo", "quadkey"], "left").select(
        "id", *[F.col(c).cast("long").alias(c) for c in cols]
    )


def choose_zoom(universe: DataFrame, params: TurfParams = TurfParams()) -> DataFrame:
    """``(id, zoom)`` for every record of the universe."""
    return assign_turfs(universe, params).select("id", "zoom")


def quadtree_cut_by_total(universe: DataFrame, params: TurfParams = TurfParams(),
                          turf_max: int = 20) -> DataFrame:
    """Plain quadtree cut for comparison with the sibling rule.

    A record takes the shallowest level ``L`` (from ``min_zoom``) at which its
    own level-``L`` tile holds at most ``turf_max`` targets of its area, or
    ``max_zoom`` if none does. Turfs of one area never nest.
    """
    levels = list(range(params.min_zoom, params.max_zoom + 1))
    tiles = finest_tiles(universe)
    counts = tile_counts_from_tiles(tiles, levels)
    per_level = _levels(tiles, levels).select(
        "geo", "quadkey", F.col("zoom").cast("int").alias("zoom"), "tile"
    )
    fits = per_level.join(counts.select("geo", "zoom", "tile", "n"), ["geo", "zoom", "tile"])
    chosen = fits.groupBy("geo", "quadkey").agg(
        F.min(F.when(F.col("n") <= turf_max, F.col("zoom"))).alias("zoom")
    )
    out = universe.join(chosen, ["geo", "quadkey"], "left")
    keyed = F.col("geo").isNotNull() & F.col("quadkey").isNotNull()
    zoom = (
        F.when(keyed, F.coalesce(F.col("zoom"), F.lit(params.max_zoom)))
        .otherwise(F.lit(params.min_zoom))
        .cast("int")
    )
    return out.withColumn("zoom", zoom).withColumn("turf", F.expr("substring(quadkey, 1, zoom)"))


def zoom_profile(universe: DataFrame, zooms: list[int] = list(range(9, 15)),
                 target_min: int = 10, target_max: int = 20, by_geo: bool = False) -> DataFrame:
    """How full occupied tiles are at each fixed zoom.

    ``tiles`` occupied tiles, ``min_n``/``max_n`` their smallest and largest
    count, and how many fall ``below``, ``within`` or ``above`` the inclusive
    range ``target_min..target_max``. Ignores the area unless ``by_geo``.
    """
    keyed = universe.where(F.col("quadkey").isNotNull())
    group = ["geo"] if by_geo else []
    if by_geo:
        keyed = keyed.where(F.col("geo").isNotNull())
    finest = keyed.groupBy(*group, "quadkey").agg(F.count(F.lit(1)).alias("n"))
    lv = F.explode(F.array(*[F.lit(z) for z in zooms])).alias("zoom")
    per_tile = (
        finest.select(*group, "quadkey", "n", lv)
        .groupBy(*group, "zoom", F.expr("substring(quadkey, 1, zoom)").alias("tile"))
        .agg(F.sum("n").alias("n"))
    )
    return per_tile.groupBy(*group, "zoom").agg(
        F.count(F.lit(1)).alias("tiles"),
        F.min("n").cast("long").alias("min_n"),
        F.max("n").cast("long").alias("max_n"),
        F.count_if(F.col("n") < target_min).alias("below"),
        F.count_if(F.col("n").between(target_min, target_max)).alias("within"),
        F.count_if(F.col("n") > target_max).alias("above"),
    ).select(*group, F.col("zoom").cast("int").alias("zoom"), "tiles", "min_n", "max_n",
             "below", "within", "above")


def split_threshold_sweep(universe: DataFrame, thresholds: list[int],
                          params: TurfParams = TurfParams(), small_below: int = 10) -> DataFrame:
    """Turf count, largest turf and small turfs of the cut for several thresholds.

    The densest-child values do not depend on the threshold, so they are
    computed once per finest tile; each threshold then only re-chooses the
    zoom of each finest tile and sums tile counts into turfs. The targets are
    read once for all thresholds.
    """
    tiles = finest_tiles(universe)
    dens = densest_by_tile(universe, params).join(tiles, ["geo", "quadkey"])
    split = F.explode(F.array(*[F.lit(t) for t in thresholds])).alias("split_at")
    deepest = F.greatest(
        *[F.when(F.col(f"max_{L}") >= F.col("split_at"), F.lit(L)) for L in params.levels]
    )
    maxes = [f"max_{L}" for L in params.levels]
    per_tile = dens.select("geo", "quadkey", "n", *maxes, split).withColumn(
        "zoom", F.coalesce(deepest, F.lit(params.min_zoom))
    )
    turfs = per_tile.groupBy("split_at", "geo", F.expr("substring(quadkey, 1, zoom)").alias("turf")).agg(
        F.sum("n").alias("size")
    )
    return turfs.groupBy("split_at").agg(
        F.count(F.lit(1)).alias("turfs"),
        F.max("size").alias("largest"),
        F.count_if(F.col("size") < small_below).alias("small_turfs"),
        F.sum(F.when(F.col("size") < small_below, F.col("size")).otherwise(0)).alias("in_small"),
    ).select(F.col("split_at").cast("int"), *[F.col(c).cast("long").alias(c)
                                              for c in ("turfs", "largest", "small_turfs", "in_small")])


def approx_zoom_profile(targets: DataFrame, keys: DataFrame, zooms: list[int] = list(range(9, 15)),
                        target_min: int = 10, target_max: int = 20, max_zoom: int = 14,
                        sketch_bits: int = 13) -> DataFrame:
    """Zoom profile for very large exports, with distinct targets per tile estimated.

    It skips deduplicating the export: targets are joined to their keys as
    delivered, and each finest tile keeps a sketch of its distinct ids, which
    is small where ids are few. Larger tiles unite the sketches below them.
    Estimates have a standard error of about ``1 / sqrt(2 ** sketch_bits)``.
    """
    from doorgrid.operators.universe import usable_keys

    keyed = targets.select("id").join(usable_keys(keys, max_zoom), "id")
    finest = keyed.groupBy("quadkey").agg(F.hll_sketch_agg("id", F.lit(sketch_bits)).alias("ids"))
    lv = F.explode(F.array(*[F.lit(z) for z in zooms])).alias("zoom")
    per_tile = finest.select("quadkey", "ids", lv).groupBy(
        "zoom", F.expr("substring(quadkey, 1, zoom)").alias("tile")
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("n"))
    return per_tile.groupBy("zoom").agg(
        F.count(F.lit(1)).alias("tiles"),
        F.min("n").cast("long").alias("min_n"),
        F.max("n").cast("long").alias("max_n"),
        F.count_if(F.col("n") < target_min).alias("below"),
        F.count_if(F.col("n").between(target_min, target_max)).alias("within"),
        F.count_if(F.col("n") > target_max).alias("above"),
    ).select(F.col("zoom").cast("int").alias("zoom"), "tiles", "min_n", "max_n", "below",
             "within", "above")
