"""The closest points on a 2-D map, found tile by tile.

The map is cut into strips of about as many points each, and every strip
into tiles of `tile` to twice as many points, so crowded regions get more
and smaller tiles.  A point's nearest neighbours within its own tile give
the distance beyond which no closer point can be; it then visits exactly
the tiles whose bounding box lies within that distance.

Points at one place share their neighbours.  Each place is searched for
once, and only its first k + 1 ids can be anyone's neighbours, so a pile of
points on one spot costs no more than a few.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appmotif.session import checkpoint_dir, ship_package

TILE = 1000
# Bounding boxes sent to every task; larger maps get larger tiles instead.
MOST_TILES = 65_536
# Points compared with a tile at a time.
_BLOCK = 256


def _tiled(members: DataFrame, tile: int) -> DataFrame:
    """Members with the number of their tile."""
    n = members.count()
    size = max(tile, math.ceil(n / MOST_TILES))
    in_strip = Window.partitionBy("strip")
    at = F.row_number().over(in_strip.orderBy("y", "x", "id")) - 1
    rows = F.count(F.lit(1)).over(in_strip)
    tiles = F.greatest(F.floor(rows / size), F.lit(1))
    return (members.repartitionByRange(max(1, round(math.sqrt(n / size))), "x", "y", "id")
            .withColumn("strip", F.spark_partition_id().cast("long"))
            .select("id", "x", "y", "searched",
                    (F.col("strip") * MOST_TILES * 2 + F.floor(at * tiles / rows)).alias("tile")))


def _distances(places: np.ndarray, others: np.ndarray) -> np.ndarray:
    gap = places[:, None, :] - others[None, :, :]
    return np.sqrt(gap[..., 0] * gap[..., 0] + gap[..., 1] * gap[..., 1])


def _visits(boxes: pd.DataFrame, k: int):
    """Which tiles each place of a tile has to look into, its own included."""
    low, high = boxes[["x0", "y0"]].to_numpy(), boxes[["x1", "y1"]].to_numpy()
    tiles = boxes["tile"].to_numpy()

    def visits(rows: pd.DataFrame) -> pd.DataFrame:
        points = rows[["x", "y"]].to_numpy()
        places, found = points[rows["searched"].to_numpy()], []
        for start in range(0, len(places), _BLOCK):
            block = places[start:start + _BLOCK]
            reach = np.full(len(block), np.inf)
            if len(points) > k:
                # A little more than the distance itself, against rounding.
                reach = np.partition(_distances(block, points), k, axis=1)[:, k] * (1 + 1e-9)
            outside = np.maximum(np.maximum(low - block[:, None, :], block[:, None, :] - high), 0)
            place, box = np.nonzero(np.hypot(outside[..., 0], outside[..., 1]) <= reach[:, None])
            found.append(pd.DataFrame({"tile": tiles[box], "x": block[place, 0], "y": block[place, 1]}))
        return pd.concat(found) if found else pd.DataFrame({"tile": [], "x": [], "y": []})
    return visits


def _compare(k: int):
    """The k + 1 closest members of a tile to each place that visits it."""
    def compare(visitors: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("id")
        ids, points = members["id"].to_numpy(), members[["x", "y"]].to_numpy()
        places, found = visitors[["x", "y"]].to_numpy(), []
        for start in range(0, len(places), _BLOCK):
            block = places[start:start + _BLOCK]
            distance = _distances(block, points)
            best = np.argsort(distance, axis=1, kind="stable")[:, :k + 1]
            place = np.repeat(np.arange(len(block)), best.shape[1])
            found.append(pd.DataFrame({"x": block[place, 0], "y": block[place, 1], "id": ids[best.ravel()],
                                       "distance": distance[place, best.ravel()]}))
        return pd.concat(found) if found else pd.DataFrame({"x": [], "y": [], "id": [], "distance": []})
    return compare


def nearest_points(points: DataFrame, k: int, tile: int = TILE) -> DataFrame:
    """Each point's k closest others: id, rank from 1, neighbor_id, distance.

    ``points`` has id (unique), x and y; rows with a missing value or NaN are
    neither searched for nor found.  Ties go to the smaller id; a point has
    fewer neighbours if fewer others exist.
    """
    spark = points.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    points = points.select("id", F.col("x").cast("double"), F.col("y").cast("double")).where(
        "id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)")
    members = (points.withColumn("nth", F.row_number().over(Window.partitionBy("x", "y").orderBy("id")))
               .where(F.col("nth") <= k + 1).select("id", "x", "y", (F.col("nth") == 1).alias("searched")))
    # Written once: a task that is run again must find the same tiles.
    tiled = _tiled(members, tile).checkpoint()
    boxes = tiled.groupBy("tile").agg(F.min("x").alias("x0"), F.min("y").alias("y0"),
                                      F.max("x").alias("x1"), F.max("y").alias("y1")).toPandas()
    visits = tiled.groupBy("tile").applyInPandas(_visits(boxes, k), "tile long, x double, y double")
    close = visits.groupBy("tile").cogroup(tiled.groupBy("tile")).applyInPandas(
        _compare(k), "x double, y double, id string, distance double")
    # A place visits few tiles and brings k + 1 ids from each, so its list is short.
    lists = close.groupBy("x", "y").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("distance", F.col("id").alias("neighbor_id")))), 1, k + 1).alias("close"))
    others = F.slice(F.filter("close", lambda c: c["neighbor_id"] != F.col("id")), 1, k)
    return (points.join(lists, ["x", "y"]).select("id", F.posexplode(others).alias("at", "c"))
            .select("id", (F.col("at") + 1).alias("rank"), "c.neighbor_id", "c.distance"))
