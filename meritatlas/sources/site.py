"""Generate interactive map pages for marker layers of any size.

Markers are not embedded in the page. Each layer is sorted along a Z-order curve and split into small files. Index
files list these with their bounding boxes, and are indexed recursively until the top level fits in the page. The
page loads only the files in the viewport, and draws one cluster marker per file when there are too many markers to
show. The data files are JavaScript rather than JSON so that the page also works when opened directly from disk.
"""

from __future__ import annotations

import html
import json
import posixpath
from importlib import resources
from string import Template

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.geo import z_order
from meritatlas.functions.text import concat_parts
from meritatlas.scratch import materialize_with_count
from meritatlas.sources import filesystem

# Initial map center (latitude, longitude) and zoom level.
MAP_CENTRE = (62.0, 15.0)
INITIAL_ZOOM = 5

ENTRIES_PER_FILE = 500

_CALL, _END = "atlas.add(", ");"
_BOUNDING_BOX_SCHEMA = (
    "south double, west double, north double, east double, markers bigint"
)


def write_map_page(
    path: str,
    title: str,
    features: DataFrame,
    legend: DataFrame | None,
    entries_per_file: int = ENTRIES_PER_FILE,
) -> None:
    """Write ``index.html`` and its data to a new directory, from rows with coordinates and a GeoJSON ``feature``."""
    spark, level = features.sparkSession, 0
    entries = features.select("latitude", "longitude", F.col("feature").alias("entry"))
    while True:
        _write_entries(entries, f"{path}/level{level}", entries_per_file)
        file_index, num_files = materialize_with_count(
            build_file_index(spark.read.text(f"{path}/level{level}"), level)
        )
        if num_files <= entries_per_file:
            break
        entries = file_index.select(
            F.col("south").alias("latitude"),
            F.col("west").alias("longitude"),
            F.to_json(F.struct("*")).alias("entry"),
        )
        level += 1

    settings = {
        "centre": MAP_CENTRE,
        "zoom": INITIAL_ZOOM,
        "legend": (
            [] if legend is None else [band.asDict() for band in legend.collect()]
        ),
        "files": [file.asDict() for file in file_index.collect()],
    }
    assets = resources.files(__package__)
    page = Template(assets.joinpath("map_page.html").read_text("utf-8")).substitute(
        title=html.escape(title),
        settings=json.dumps(settings).replace("<", "\\u003c"),
        viewer=assets.joinpath("map_viewer.js").read_text("utf-8"),
    )
    filesystem.write_text(spark, posixpath.join(path, "index.html"), page)


def build_file_index(lines: DataFrame, level: int) -> DataFrame:
    """Aggregate the lines of one ``level`` into a row per ``file`` with its bounding box and marker count."""
    entry_json = F.substr(
        "value", F.lit(len(_CALL) + 1), F.length("value") - len(_CALL + _END)
    )
    if level == 0:
        point = F.from_json(entry_json, "geometry struct<coordinates: array<double>>")[
            "geometry"
        ]["coordinates"]
        bounding_boxes = lines.select(
            point.alias("point"), "_metadata.file_name"
        ).selectExpr(
            "file_name",
            "point[1] south",
            "point[0] west",
            "point[1] north",
            "point[0] east",
            "1 markers",
        )
    else:
        bounding_boxes = lines.select(
            "_metadata.file_name",
            F.inline(F.array(F.from_json(entry_json, _BOUNDING_BOX_SCHEMA))),
        )
    return bounding_boxes.groupBy(
        concat_parts(f"level{level}/", F.col("file_name")).alias("file")
    ).agg(
        F.lit(level).alias("level"),
        *(F.min(edge).alias(edge) for edge in ("south", "west")),
        *(F.max(edge).alias(edge) for edge in ("north", "east")),
        F.sum("markers").alias("markers"),
    )


def _write_entries(entries: DataFrame, path: str, entries_per_file: int) -> None:
    sort_keys = [z_order(F.col("latitude"), F.col("longitude")), F.col("entry")]
    lines = (
        entries.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(concat_parts(_CALL, F.col("entry"), _END))
    )
    lines.write.option("maxRecordsPerFile", entries_per_file).text(path)
