"""Applying the addition and removal feeds to the target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorgrid.functions.geo import quadkey
from doorgrid.operators.universe import usable_keys
from doorgrid.sources.tables import TARGET_COLUMNS

# Priority of an event kind when two events of one id share a timestamp.
BASE_ROW, ADDITION, REMOVAL = 0, 1, 2


def change_events(targets: DataFrame | None, additions: DataFrame,
                  removals: DataFrame) -> DataFrame:
    """Every row of the three sources as ``(id, ev)``.

    ``ev`` is a struct ordered so that its maximum is the winning event: the
    latest event time, then removal over addition over the exported row, then
    the latest arrival. ``ev.row`` holds the target columns (NULL for a
    removal).
    """
    row = F.struct(*[F.col(c) for c in TARGET_COLUMNS])
    none_row = F.lit(None).cast(additions.select(row.alias("r")).schema["r"].dataType)
    parts = [
        additions.select(
            "id", F.struct(F.col("added_at").alias("t"), F.lit(ADDITION).alias("kind"),
                           F.col("loaded_at").alias("loaded"), row.alias("row")).alias("ev")
        ),
        removals.select(
            "id", F.struct(F.col("removed_at").alias("t"), F.lit(REMOVAL).alias("kind"),
                           F.col("loaded_at").alias("loaded"), none_row.alias("row")).alias("ev")
        ),
    ]
    if targets is not None:
        parts.append(
            targets.select(
                "id", F.struct(F.col("updated_at").alias("t"), F.lit(BASE_ROW).alias("kind"),
                               F.lit(None).cast("timestamp").alias("loaded"),
                               row.alias("row")).alias("ev")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_events(events: DataFrame) -> DataFrame:
    """The winning event per id: a partial ``max`` aggregate, so repeated
    deliveries and hot ids collapse before the shuffle."""
    return events.groupBy("id").agg(F.max("ev").alias("ev"))


def current_rows(latest: DataFrame) -> DataFrame:
    """Target rows of ids whose winning event is not a removal."""
    return latest.where(F.col("ev.kind") != REMOVAL).select(
        *[F.col(f"ev.row.{c}").alias(c) for c in TARGET_COLUMNS]
    )


def upsert_target_changes(targets: DataFrame, additions: DataFrame,
                          removals: DataFrame) -> DataFrame:
    """One current row per target after applying both feeds by event time.

    Exact repeats count once (``max`` is idempotent); late rows count by event
    time; removals of unknown ids do nothing.
    """
    return current_rows(latest_events(change_events(targets, additions, removals)))


def target_history(targets: DataFrame, additions: DataFrame, removals: DataFrame) -> DataFrame:
    """Every version of every target, with the time span in which it held.

    A version starts at its event's time and ends at the id's next event, or
    never (NULL). A removal ends a version and starts none. Of events at one
    time only the winning one counts, as in ``change_events``.
    """
    events = change_events(targets, additions, removals)
    events = events.groupBy("id", F.col("ev.t").alias("valid_from")).agg(F.max("ev").alias("ev"))
    by_time = Window.partitionBy("id").orderBy("valid_from")
    spans = events.withColumn("valid_to", F.lead("valid_from").over(by_time)).where(F.col("ev.kind") != REMOVAL)
    return spans.select("id", "valid_from", "valid_to",
                        *[F.col(f"ev.row.{c}").alias(c) for c in TARGET_COLUMNS if c != "id"])


def latest_additions(additions: DataFrame) -> DataFrame:
    """Each added id's row with the latest ``added_at``, then latest ``loaded_at``."""
    ev = F.struct("added_at", "loaded_at", F.struct(*[F.col(c) for c in TARGET_COLUMNS]).alias("row"))
    return additions.groupBy("id").agg(F.max(ev).alias("ev")).select(
        *[F.col(f"ev.row.{c}").alias(c) for c in TARGET_COLUMNS]
    )


def apply_changes(targets: DataFrame, keys: DataFrame, additions: DataFrame,
                  removals: DataFrame, max_zoom: int = 14) -> tuple[DataFrame, DataFrame]:
    """The changed universe inputs: ``(targets, keys)``.

    Removals go first, then every added id replaces or adds its latest row, so
    an id both removed and added stays. Added ids are keyed from their own
    coordinates; the others keep their geocoder key. Copies of exported rows
    stay; ``build_universe`` removes them with its only shuffle of targets.
    """
    added = latest_additions(additions)
    added_ids = added.select("id")
    removed_ids = removals.select("id").distinct()
    kept = (
        targets.select(*TARGET_COLUMNS)
        .join(removed_ids, "id", "left_anti")
        .join(added_ids, "id", "left_anti")
    )
    new_targets = kept.unionByName(added)
    new_keys = usable_keys(keys, max_zoom).join(added_ids, "id", "left_anti").unionByName(
        added.select("id", quadkey("address_latitude", "address_longitude", max_zoom).alias("quadkey"))
    )
    return new_targets, new_keys


def list_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Targets added, removed, moved or relabelled between two final list tables."""
    b = before.select("id", F.col("geo").alias("geo_before"), F.col("final_turf").alias("turf_b"),
                      F.col("final_list_number").alias("list_before"), F.lit(True).alias("_b"))
    a = after.select("id", F.col("geo").alias("geo_after"), F.col("final_turf").alias("turf_a"),
                     F.col("final_list_number").alias("list_after"), F.lit(True).alias("_a"))
    j = b.join(a, "id", "full_outer")
    change = (
        F.when(F.col("_b").isNull(), "added")
        .when(F.col("_a").isNull(), "removed")
        .when(~F.col("geo_before").eqNullSafe(F.col("geo_after"))
              | ~F.col("turf_b").eqNullSafe(F.col("turf_a")), "moved")
        .when(~F.col("list_before").eqNullSafe(F.col("list_after")), "relabelled")
    )
    return j.select("id", change.alias("change"), "geo_before", "geo_after", "list_before",
                    "list_after").where(F.col("change").isNotNull())

