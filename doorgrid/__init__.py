"""doorgrid: density-adaptive canvassing territories ("turfs") on Spark.

Cut geocoded targets into map-tile turfs that are small where targets are
dense and large where they are sparse, dissolve undersized turfs into their
nearest suitable neighbours, and number the resulting walk lists within each
organising area.
"""

from doorgrid.params import TurfParams

__all__ = ["TurfParams"]
