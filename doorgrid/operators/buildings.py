"""Lists inside large apartment buildings, which no tile can divide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorgrid.functions.geo import valid_coordinates
from doorgrid.operators.sheets import door_text

#: The first unit in an address as ``door_text`` gives it: a number of up to 6 digits and perhaps a letter.
UNIT = r"^(.*?)(?<![^ ])apt ([0-9]{1,6})([a-z]?)(?![^ ])"
BUILDING = ["geo", "lat", "lon", "street"]


def with_units(universe: DataFrame) -> DataFrame:
    """Adds ``street, number, letter`` to the located members whose address names a unit."""
    text = door_text("address")
    return universe.where(F.col("geo").isNotNull() & valid_coordinates("lat", "lon") & text.rlike(UNIT)).select(
        "*", F.trim(F.regexp_extract(text, UNIT, 1)).alias("street"),
        F.regexp_extract(text, UNIT, 2).cast("long").alias("number"), F.regexp_extract(text, UNIT, 3).alias("letter"))


def _starts(units: Column, most: int) -> Column:
    """The units with which a new list starts, when units fill lists in order."""
    state = F.struct(F.lit(most).cast("long").alias("filled"), F.array().cast("array<struct<number:bigint,letter:string>>").alias("starts"))

    def add(at: Column, unit: Column) -> Column:
        fits = (at["filled"] + unit["n"] <= most) & (F.size(at["starts"]) > 0)
        start = F.array(F.struct(unit["number"].alias("number"), unit["letter"].alias("letter")))
        return F.struct(F.when(fits, at["filled"] + unit["n"]).otherwise(unit["n"]).alias("filled"),
                        F.when(fits, at["starts"]).otherwise(F.concat(at["starts"], start)).alias("starts"))

    return F.aggregate(units, state, add)["starts"]


def building_lists(universe: DataFrame, least: int = 20, most: int = 20) -> DataFrame:
    """``id, geo, lat, lon, street, unit, list, list_size`` for members in buildings of ``least`` or more.

    A unit is never divided. It goes on the current list while that holds at
    most ``most`` members, else it starts the next one. Only the units of a
    building, not its members, come together in one row.
    """
    members = with_units(universe)
    units = members.groupBy(*BUILDING, "number", "letter").agg(F.count(F.lit(1)).alias("n"))
    buildings = units.groupBy(*BUILDING).agg(
        F.sum("n").alias("total"), F.array_sort(F.collect_list(F.struct("number", "letter", "n"))).alias("units")
    ).where(F.col("total") >= least).withColumn("starts", _starts(F.col("units"), most))
    unit = F.col("unit")
    before = F.filter("starts", lambda s: s <= F.struct(unit["number"].alias("number"), unit["letter"].alias("letter")))
    placed = buildings.select(*BUILDING, "starts", F.explode("units").alias("unit")).select(
        *BUILDING, "unit.number", "unit.letter", "unit.n", F.size(before).cast("long").alias("list"))
    sizes = placed.groupBy(*BUILDING, "list").agg(F.sum("n").alias("list_size"))
    listed = placed.drop("n").join(sizes, [*BUILDING, "list"])
    return members.join(listed, [*BUILDING, "number", "letter"]).select(
        "id", *BUILDING, F.concat(F.col("number"), F.col("letter")).alias("unit"), "list", "list_size")
