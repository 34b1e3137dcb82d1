"""Single-pass HTML to plain text conversion that preserves the source's line breaks."""

from __future__ import annotations

import html
import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

from meritatlas.functions.text import collection_literal, concat_parts

# Matches comments, script and style elements, and tags. Unclosed markup matches to the end of the page, so no
# part of a malformed page is scanned twice.
MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|(script|style)(?=[\s/>])[^>]*+.*?(?:</\1(?=[\s/>])[^>]*+>?|\z)"
    r"|[a-z/!?][^>]*+>?)"
)
# Only names matching this pattern are looked up in the named entity table.
ENTITY_NAME_PATTERN = r"\A[A-Za-z][A-Za-z0-9]{1,31}\z"


def plain_text(page: Column) -> Column:
    """Strip the page's markup without inserting separators, then decode entities once."""
    return decode_entities(F.regexp_replace(page, MARKUP_PATTERN, ""))


def decode_entities(text: Column) -> Column:
    """Decode ``&name;``, ``&#228;`` and ``&#xE4;`` entities, leaving other ampersand sequences unchanged."""
    entities = collection_literal(_build_entity_table(), "map<string,string>")

    def decode(segment: Column, index: Column) -> Column:
        end = F.instr(segment, ";")
        name = F.substr(segment, F.lit(1), end - 1)
        character = F.when(name.rlike(ENTITY_NAME_PATTERN), entities[name]).otherwise(
            _decode_numeric_entity(name)
        )
        decoded = F.concat(character, F.substr(segment, end + 1))
        return F.when(index == 0, segment).otherwise(
            F.coalesce(decoded, concat_parts("&", segment))
        )

    return F.array_join(F.transform(F.split(text, "&"), decode), "")


def _build_entity_table() -> dict[str, str]:
    """Build the HTML5 named entity table. Spark map lookups are linear, so Latin letters and symbols come first."""
    sorted_entities = sorted(html.entities.html5.items(), key=lambda entity: entity[1])
    return {
        name[:-1]: character
        for name, character in sorted_entities
        if name.endswith(";")
    }


def _decode_numeric_entity(name: Column) -> Column:
    """Decode a numeric entity such as ``#228`` or ``#xE4``; null for other names and invalid code points."""
    code = (
        F.when(name.rlike(r"\A#0*+\d{1,7}\z"), F.substr(name, F.lit(2)))
        .when(
            name.rlike(r"\A#[xX]0*+\p{XDigit}{1,6}\z"),
            F.conv(F.substr(name, F.lit(3)), 16, 10),
        )
        .cast("int")
    )
    # Browsers interpret code points 128 to 159 as Windows-1252.
    cp1252_chars = F.lit(
        "".join(html.unescape(f"&#{number};") for number in range(128, 160))
    )
    utf32_with_bom = F.unhex(concat_parts("0000FEFF", F.lpad(F.hex(code), 8, "0")))
    return (
        F.when(~name.startswith("#"), None)
        .when(code.between(128, 159), F.substr(cp1252_chars, code - 127, F.lit(1)))
        .when(
            (code < 0xD800) | code.between(0xE000, 0x10FFFF),
            F.decode(utf32_with_bom, "UTF-32"),
        )
    )
