"""Parsing of semicolon-delimited lines whose field count and order vary between files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meritatlas.functions.text import concat_parts

FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^;]*+);'


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving empty fields and quotes."""
    quote_aware_fields = F.regexp_extract_all(
        concat_parts(line, ";"), F.lit(FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ";"))


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
