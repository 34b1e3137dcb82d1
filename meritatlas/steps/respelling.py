"""Fuzzy matching of addresses against cached addresses with slightly different spellings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meritatlas.functions.geocoders import parse_cache_key
from meritatlas.functions.text import normalize_whitespace
from meritatlas.operators.keyed import (
    skew_aware_lookup_join,
    get_earliest_per_key,
    lookup_join,
)
from meritatlas.operators.similar import find_similar_texts
from meritatlas.scratch import materialize
from meritatlas.steps.caches import get_valid_points

MAX_EDITS = 2


def fuzzy_match_addresses(
    schools: DataFrame, coords: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return schools whose address closely matches a cached one, with ``matched_key``, ``edits`` and coordinates.

    The municipality and the address's digits must match exactly, since a different house number is a different
    place. Case, whitespace and Unicode form are normalized first. The lowest edit distance wins, with ties broken
    by key order.
    """
    entries = (
        get_valid_points(coords)
        .withColumns(parse_cache_key(F.col("cache_key")))
        .where(F.col("address").isNotNull())
    )
    normalized_entries = _normalize_for_matching(
        entries.withColumnRenamed("cache_key", "matched_key")
    )
    cached_addresses = materialize(
        get_earliest_per_key(normalized_entries, ["text", "block"], ["matched_key"])
    )
    school_addresses = materialize(_normalize_for_matching(schools))

    matches = find_similar_texts(
        school_addresses.select("block", "text").distinct(), cached_addresses, max_edits
    )
    matches_with_coords = lookup_join(
        matches,
        cached_addresses.withColumnRenamed("text", "known_text"),
        ["known_text", "block"],
    )
    best_matches = materialize(
        get_earliest_per_key(
            matches_with_coords.drop("known_text"),
            ["text", "block"],
            ["edits", "matched_key"],
        )
    )
    return skew_aware_lookup_join(
        school_addresses, best_matches, ["text", "block"], "inner"
    ).drop("block", "text")


def _normalize_for_matching(places: DataFrame) -> DataFrame:
    """Replace address and municipality with the normalized ``text`` to compare and the blocking key ``block``."""
    normalized = places.withColumn(
        "text",
        normalize_whitespace(
            F.pandas_udf(_normalize_lowercase, StringType())("address")
        ),
    )
    digits = F.regexp_replace("text", "[^0-9]+", "")
    return normalized.withColumn(
        "block", F.concat_ws("|", digits, "municipality")
    ).drop("address", "municipality")


def _normalize_lowercase(texts: pd.Series) -> pd.Series:
    """Normalize to NFC and lowercase. Uses pandas because Spark has no Unicode normalization function."""
    return texts.str.normalize("NFC").str.lower()
