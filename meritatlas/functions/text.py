"""String column helpers. Whitespace always means Unicode whitespace, including non-breaking spaces."""

from __future__ import annotations

import json
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for missing values in cache keys, geocoder queries and popups.
MISSING_TEXT = "nan"


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a large array or map literal that is sent to Spark in one call and constant-folded during planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and string literals; null if any column is null."""
    return F.concat(*(F.lit(part) for part in parts))


def format_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` in the template with its value cast to a string. Unused values are ignored."""
    parts: list[Column | str] = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts += [literal, values[name].cast("string")] if name else [literal]
    return concat_parts(*parts)


def fill_missing_text(text: Column) -> Column:
    """Replace null with the ``MISSING_TEXT`` placeholder."""
    return F.coalesce(text, F.lit(MISSING_TEXT))


def is_non_empty(text: Column) -> Column:
    """Return whether the text is neither null nor empty. Whitespace-only text counts as non-empty."""
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def first_word(text: Column) -> Column:
    """Return the first whitespace-delimited token, or null if there is none."""
    return empty_to_null(F.regexp_extract(text, r"(?U)\S+", 0))
