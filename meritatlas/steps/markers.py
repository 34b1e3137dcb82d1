"""Marker styles and popups for geocoded schools with assigned colors.

Popups contain unescaped school text, which consumers must escape before rendering it in a browser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.numbers import one_decimal
from meritatlas.functions.owners import is_private, owner_type_label
from meritatlas.functions.text import format_template, concat_parts, fill_missing_text

# Popup templates for the three layer types, and the extra line for layers that show the owner type.
MERIT_POPUP = "<b>{name}</b>{type_line}<br>Merit: {merit}/340<br>Municipality: {municipality}<br>Address: {address}"
RANKED_POPUP = (
    "<b>#{rank} - {name}</b>{type_line}<br>Merit: {merit}/340<br>Rank: {rank} of {total} in Sweden"
    "<br>Municipality: {municipality}<br>Address: {address}"
)
TIER_POPUP = "{name}<br>Merit: {exact_merit}<br>{address}"
TYPE_LINE = "<br>Type: "

# Sizes in pixels. Diamonds are drawn larger than circles to give them similar visual weight.
MERIT_RADIUS = 6
RANKED_RADIUS = 8
TIER_RADIUS = 8
DIAMOND_EXTRA_RADIUS = 2
LABEL_ANCHOR = (-15, 8)
BAND_STYLE = {"fill_opacity": 0.8, "weight": 2}
TIER_STYLE = {"fill_opacity": 0.2, "weight": 3}


def build_merit_markers(schools: DataFrame, typed: bool = False) -> DataFrame:
    """Add the merit map's style. With ``typed``, private schools are diamonds and all outlines are black."""
    return _with_marker_style(schools, MERIT_POPUP, MERIT_RADIUS, BAND_STYLE, typed)


def ranked_markers(schools: DataFrame, typed: bool = False) -> DataFrame:
    """Add the ranked map's style: larger markers labeled with the rank."""
    label_columns = {
        "label": F.col("merit_rank").cast("string"),
        "label_anchor": F.lit(list(LABEL_ANCHOR)),
    }
    return _with_marker_style(
        schools, RANKED_POPUP, RANKED_RADIUS, BAND_STYLE, typed
    ).withColumns(label_columns)


def build_tier_markers(schools: DataFrame) -> DataFrame:
    """Add the basic marker style for the top schools map."""
    return _with_marker_style(schools, TIER_POPUP, TIER_RADIUS, TIER_STYLE, typed=False)


def with_feature(markers: DataFrame) -> DataFrame:
    """Add ``feature``, the marker serialized as single-line GeoJSON, including shape and label if present."""
    properties = F.struct(
        "school_id",
        "popup",
        F.col("stroke_color").alias("color"),
        "fill_color",
        "radius",
        "fill_opacity",
        "weight",
        *(
            name
            for name in ("shape", "label", "label_anchor")
            if name in markers.columns
        ),
    )
    geometry = F.struct(
        F.lit("Point").alias("type"),
        F.array("longitude", "latitude").alias("coordinates"),
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        geometry.alias("geometry"),
        properties.alias("properties"),
    )
    return markers.withColumn("feature", F.to_json(feature))


def _with_marker_style(
    schools: DataFrame,
    popup_template: str,
    radius: int,
    style: dict[str, float],
    typed: bool,
) -> DataFrame:
    is_diamond = is_private() if typed else F.lit(False)
    return schools.withColumns(
        {
            "shape": F.when(is_diamond, "diamond").otherwise("circle"),
            "radius": F.when(is_diamond, radius + DIAMOND_EXTRA_RADIUS).otherwise(
                radius
            ),
            "fill_color": F.col("color"),
            "stroke_color": F.lit("black") if typed else F.col("color"),
            **{name: F.lit(value) for name, value in style.items()},
            "popup": _render_popup(popup_template, typed),
        }
    )


def _render_popup(template: str, typed: bool) -> Column:
    return format_template(
        template,
        name=fill_missing_text(F.col("school_name")),
        type_line=concat_parts(TYPE_LINE, owner_type_label()) if typed else F.lit(""),
        merit=one_decimal(F.col("merit_value")),
        exact_merit=F.col("merit_value"),
        rank=F.col("merit_rank"),
        total=F.col("ranked_total"),
        municipality=fill_missing_text(F.col("municipality")),
        address=fill_missing_text(F.col("address")),
    )
