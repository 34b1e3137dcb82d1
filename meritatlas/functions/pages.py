"""School page parsing: extract the school id from the URL and the postal address from the text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meritatlas.functions.text import empty_to_null, trim_whitespace

# The query parameter that identifies the school, and the label that precedes its address.
ID_PARAMETER = "schoolUnitID"
ADDRESS_LABEL = "Adress"

URL_ID_PATTERN = rf"\A[^?#]*+\?(?:[^#]*?&)??{ID_PARAMETER}(?:=([^&#]*+))?(?:[&#]|\z)"
# Matches a line containing only the label, followed by a line longer than three characters after trimming.
LINE_AFTER_LABEL_PATTERN = (
    rf"(?U)\n[^\S\n]*+{ADDRESS_LABEL}[^\S\n]*+\n[^\S\n]*+(\S[^\n]{{2,}}\S)"
)
TEXT_AFTER_LABEL_PATTERN = rf"(?U){ADDRESS_LABEL}:?\s*([^\n]+)"


def school_id_in(url: Column) -> Column:
    """Extract the URL's first school id parameter without decoding it; null if it is missing or empty."""
    return empty_to_null(F.regexp_extract(url, URL_ID_PATTERN, 1))


def line_after_label(text: Column) -> Column:
    """Extract the first valid line directly after a line containing only the address label, or null."""
    return empty_to_null(
        F.regexp_extract(F.concat(F.lit("\n"), text), LINE_AFTER_LABEL_PATTERN, 1)
    )


def extract_text_after_label(text: Column) -> Column:
    """Extract the text after the label's first occurrence, or null. This lenient rule also matches inside words."""
    return empty_to_null(
        trim_whitespace(F.regexp_extract(text, TEXT_AFTER_LABEL_PATTERN, 1))
    )
