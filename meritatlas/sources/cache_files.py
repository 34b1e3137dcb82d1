"""Read and write the caches as JSON files, the format used by single-machine tools.

Each file is one object mapping school IDs to addresses, or cache keys to ``[latitude, longitude]``. In both, null
marks a failed lookup (a negative cache entry) and is distinct from a missing key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.functions.text import concat_parts
from meritatlas.operators.frames import with_column_once
from meritatlas.operators.keyed import get_latest_per_key

ENTRIES_PER_FILE = 100_000
# Number of digits in a school ID. IDs that were saved as numbers have lost their leading zeros.
ID_DIGITS = 8
SAVE_ORDER = ("saved_at", "file_id", "nth")

# JSON grammar, plus the non-finite numbers that Python writes. Spark cannot parse numbers over 1,000 characters.
WHITESPACE_PATTERN = r"[ \t\n\r]*+"
STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER_PATTERN = (
    r"-?(?:0|[1-9]\d{0,400}+)(?:\.\d{1,400}+)?(?:[eE][+-]?\d{1,100}+)?|NaN|-?Infinity"
)
NUMBER_LIST_PATTERN = rf"\[{WHITESPACE_PATTERN}(?:(?:{NUMBER_PATTERN}|null){WHITESPACE_PATTERN}(?:,{WHITESPACE_PATTERN}(?!\])|(?=\])))*+\]"


@dataclass(frozen=True)
class CacheKind:
    """A cache definition: its name in files and reports, its columns, and the regex for its JSON values."""

    name: str
    key: str
    value: str
    value_type: str
    value_form: str


ADDRESSES = CacheKind("address", "school_id", "address", "string", STRING_PATTERN)
COORDS = CacheKind("coord", "cache_key", "coords", "array<double>", NUMBER_LIST_PATTERN)
CACHE_KINDS = (ADDRESSES, COORDS)


def read_cache_files(
    spark: SparkSession, path: str, kind: CacheKind | None = None
) -> DataFrame:
    """Read a JSON file or directory into a DataFrame with the ``cache_files`` schema.

    If ``kind`` is omitted, the file name, or else its parent directory name, must contain ``address`` or ``coord``.
    """
    kind_pattern = "|".join(cache_kind.name for cache_kind in CACHE_KINDS)
    inferred_kind = F.regexp_extract(
        F.lower(F.substring_index("_metadata.file_path", "/", -2)),
        f".*({kind_pattern})",
        1,
    )
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        (F.lit(kind.name) if kind else inferred_kind).alias("kind"),
        F.col("_metadata.file_modification_time").alias("saved_at"),
        F.col("value").alias("body"),
    )


def parse_entries(files: DataFrame, kind: CacheKind) -> DataFrame:
    """Explode the valid files of ``kind`` into raw entries with ``file_id``, ``saved_at`` and position ``nth``."""
    matching_files = files.filter(F.col("kind") == kind.name)
    entries = matching_files.select(
        "file_id",
        "saved_at",
        F.posexplode(_parse_json_body(F.col("body"), kind)).alias("nth", "entry"),
    )
    return entries.select("file_id", "saved_at", "nth", "entry.*")


def parse_address_entries(files: DataFrame) -> DataFrame:
    """Apply ``parse_entries`` to the address files and normalize IDs that were saved as numbers.

    ``saved_id`` is the key with one trailing ``.0`` removed; ``school_id`` also has its leading zeros restored.
    """
    saved_id = F.regexp_replace("school_id", r"\.0\z", "")
    padded_id = F.when(
        saved_id.rlike(rf"\A\d{{1,{ID_DIGITS}}}\z"), F.lpad(saved_id, ID_DIGITS, "0")
    )
    return parse_entries(files, ADDRESSES).withColumns(
        {"saved_id": saved_id, "school_id": padded_id.otherwise(saved_id)}
    )


def get_latest_entries(files: DataFrame, kind: CacheKind) -> DataFrame:
    """Return the latest entry per normalized key across valid files, with its ``file_id`` and ``saved_at``.

    If a key is duplicated within a file, its last occurrence is used.
    """
    entries = (
        parse_address_entries(files)
        if kind == ADDRESSES
        else parse_entries(files, kind)
    )
    return get_latest_per_key(entries.drop("saved_id"), [kind.key], SAVE_ORDER).select(
        kind.key, kind.value, "file_id", "saved_at"
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's entry count (``entries``) and validation status (``verdict``).

    The status is ``ok``, ``unknown_kind``, ``no_body``, or ``not_a_json_object`` if the body is not a JSON object
    with values in the cache's expected format.
    """
    entry_counts = (
        F.when(
            F.col("kind") == kind.name,
            F.array_size(_parse_json_body(F.col("body"), kind)),
        )
        for kind in CACHE_KINDS
    )
    status = (
        F.when(F.col("entries").isNotNull(), "ok")
        .when(~F.col("kind").isin(*(kind.name for kind in CACHE_KINDS)), "unknown_kind")
        .when(F.col("body").isNull(), "no_body")
        .otherwise("not_a_json_object")
    )
    files_with_counts = with_column_once(
        files, "entries", F.coalesce(*entry_counts).cast("long")
    )
    return files_with_counts.select(
        "file_id", "kind", "saved_at", status.alias("verdict"), "entries"
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the reason in ``verdict``."""
    return validate_files(files).filter(F.col("verdict") != "ok").drop("entries")


def write_cache_files(
    cache: DataFrame,
    path: str,
    kind: CacheKind,
    entries_per_file: int = ENTRIES_PER_FILE,
) -> None:
    """Write a cache as one JSON object per file, hash-partitioned so that each key is in exactly one file."""
    num_files = max(1, math.ceil(cache.count() / entries_per_file))
    entries = cache.select(
        F.pmod(F.xxhash64(kind.key), F.lit(num_files)).alias("file"),
        F.struct(kind.key, kind.value).alias("entry"),
    )
    # Spark's first task always writes a file. This placeholder makes it a valid JSON object even for an empty cache.
    placeholder = cache.sparkSession.range(1).toDF("file")
    padded_entries = entries.unionByName(
        placeholder, allowMissingColumns=True
    ).withColumn("file", F.col("file").cast("int"))
    entries_by_file = (
        padded_entries.repartitionById(num_files, "file")
        .groupBy("file")
        .agg(F.collect_list("entry").alias("entries"))
    )
    entries_by_file.select(
        F.to_json(F.map_from_entries(F.sort_array("entries")), {"pretty": "true"})
    ).write.text(path)


def _parse_json_body(body: Column, kind: CacheKind) -> Column:
    """Parse ``body`` into entries, preserving order and duplicate keys; null unless it is a single valid JSON object.

    Parsing it as a map would accept trailing content, reject the whole body for one very long key, and treat
    malformed values as null. Instead, it is validated against the grammar and then parsed as an array of structs.
    """
    member_pattern = rf"({STRING_PATTERN}){WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}({kind.value_form}|null)"
    object_pattern = rf'\A{WHITESPACE_PATTERN}\{{{WHITESPACE_PATTERN}(?:{member_pattern}{WHITESPACE_PATTERN}(?:,{WHITESPACE_PATTERN}(?=")|(?=\}})))*+\}}{WHITESPACE_PATTERN}\z'
    members = F.regexp_extract(body, r"(?s)\{(.*)\}", 1)
    records = F.regexp_replace(
        members, member_pattern, f'{{"{kind.key}":$1,"{kind.value}":$2}}'
    )
    schema = f"array<struct<{kind.key}: string, {kind.value}: {kind.value_type}>>"
    return F.when(
        body.rlike(object_pattern), F.from_json(concat_parts("[", records, "]"), schema)
    )
