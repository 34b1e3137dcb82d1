"""Test the column expressions on hand-picked values and against Python reference implementations."""

import html
import html.entities
import random
import re

import pytest
from pyspark.sql import functions as F

from meritatlas.functions.colors import equal_width_band, min_max_normalize, tier_color
from meritatlas.functions.delimited import split_raw_fields, unquoted
from meritatlas.functions.geocoders import (
    BACKUP,
    PRIMARY,
    cache_key,
    build_fallback_queries,
)
from meritatlas.functions.markup import plain_text
from meritatlas.functions.numbers import one_decimal, parse_figure
from meritatlas.functions.pages import (
    line_after_label,
    school_id_in,
    extract_text_after_label,
)


@pytest.fixture
def check(spark):
    def check(expression, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", expression(F.col("value"))).collect()) == cases

    return check


def test_number_parsing(check):
    valid_cases = {
        "231,5": 231.5,
        "231.5": 231.5,
        " 12,5 ": 12.5,
        "\t1e3\r\n": 1000.0,
        ",5": 0.5,
        "12,": 12.0,
        "-1E-2": -0.01,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "..",
        "~100",
        "1.234,5",
        "1d",
        "1f",
        "nan",
        "inf",
        "1e999",
        "1e",
        "0x10",
        " 1",
        "١",
    ]
    check(parse_figure, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_one_decimal_rounds_the_exact_binary_value(check):
    values = [n / 20 for n in range(-41, 7_000, 2)] + [
        0.0,
        -0.04,
        1e-9,
        1234567.25,
        2.0**52 + 1,
    ]
    check(one_decimal, {value: f"{value:.1f}" for value in values}, "double")


def test_bands_and_tiers(check):
    bands = {0.0: 0, 9.99: 0, 10.0: 1, 55.0: 5, 90.0: 9, 100.0: 9}
    check(
        lambda merit: equal_width_band(
            min_max_normalize(merit, F.lit(0.0), F.lit(100.0))
        ),
        bands,
        "double",
    )
    check(
        lambda merit: equal_width_band(min_max_normalize(merit, merit, merit)),
        {200.0: 0},
        "double",
    )
    check(
        tier_color,
        {250.0: "green", 249.9: "orange", 200.0: "orange", 199.9: "red"},
        "double",
    )


def test_splits_and_unquotes_delimited_fields(check):
    cases = {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";"c ""d"";";""': ["a;b", 'c "d";', ""],
        ' a\\;""""': [" a\\", '"'],
        '"' + 'x"";' * 50_000 + '";y': ['x";' * 50_000, "y"],
    }
    check(lambda line: F.transform(split_raw_fields(line), unquoted), cases)


def test_extracts_school_id_from_url(check):
    cases = {
        "/u?schoolUnitID=007": "007",
        "/u?a=1&schoolUnitID=7.0&schoolUnitID=8": "7.0",
        "/u?schoolUnitID=a%20b=c#top": "a%20b=c",
        "/u?schoolUnitID&schoolUnitID=8": None,
        "/u?oldschoolUnitID=7": None,
        "/u?a=?schoolUnitID=7": None,
        "/u#?schoolUnitID=7": None,
        "/u&schoolUnitID=7": None,
    }
    check(school_id_in, cases)


def test_converts_html_to_plain_text(check):
    # Synthetic HTML pages, some deliberately malformed.
    cases = {
        "<p>a<br>b</p>\r\n c": "ab\r\n c",
        "a<!-- <script> -->b<STYLE>\n<!--</style\n>c": "abc",
        "a<script>x</style></scripted>y</script>b<scripted>c": "abc",
        "1 < 2 <3 <å> <?x?><!x></>": "1 < 2 <3 <å> ",
        "a<script>" + "<script " * 50_000: "a",
        "a" + "<b " * 50_000: "a",
        "&amp;lt; &lt;b&gt; &nbsp; a & b &nosuch; &;": "&lt; <b>   a & b &nosuch; &;",
        "&#228;&#0228;&#xE4;&#Xe4;&#127891;&#150;&#xFEFF;": "ääää\U0001f393–﻿",
        "&#0;&#xD800;&#1114112;&#99999999999999999999;&#x;": "&#0;&#xD800;&#1114112;&#99999999999999999999;&#x;",
        "": "",
        None: None,
    }
    check(plain_text, cases)


def test_decodes_all_named_html_entities(check):
    page = " ".join(f"&{name}" for name in html.entities.html5 if name.endswith(";"))
    check(plain_text, {page: html.unescape(page)})


def test_address_extraction(check):
    cases = {
        "X\nAdress\n Storgatan 1 \nY": "Storgatan 1",
        "Adress\n-\nAdress\nStorgatan 1": "Storgatan 1",
        "Adress\n-\nend": "-",
        "Adress: Storgatan 1": "Storgatan 1",
        "Adressen finns": "en finns",
        "adress\nStorgatan 1": None,
        "Kontakt\nAdress": None,
        "filler\n" * 100_000 + "Adress\nSist 1": "Sist 1",
    }
    check(
        lambda text: F.coalesce(line_after_label(text), extract_text_after_label(text)),
        cases,
    )


def test_line_after_label_matches_reference_on_random_text(check):
    def get_expected_line(text):
        lines = [re.sub(r"^\s+|\s+$", "", line) for line in text.split("\n")]
        return next(
            (
                next_line
                for line, next_line in zip(lines, lines[1:])
                if line == "Adress" and next_line[3:]
            ),
            None,
        )

    rng = random.Random(0)
    parts = [
        "Adress",
        "\nAdress\n",
        "\n",
        "\r",
        " ",
        " ",
        " ",
        "\x85",
        "a",
        "bc",
        "\U0001f393",
    ]
    texts = {"".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5_000)}
    check(line_after_label, {text: get_expected_line(text) for text in texts})


def test_cache_keys(check):
    check(
        lambda address: cache_key(address, F.lit("Lund")),
        {"A 1": "A 1|Lund", "": "None|Lund", None: "None|Lund"},
    )
    check(
        lambda municipality: cache_key(F.lit("A 1"), municipality),
        {None: "A 1|nan", "": "A 1|"},
    )


def test_fallback_queries(check):
    def make_query_builder(geocoder):
        return lambda address: build_fallback_queries(address, F.lit("Lund"), geocoder)[
            "query_text"
        ]

    address_queries = ["Stora gatan 1, Lund, Sweden", "Stora gatan 1, Sweden"]
    check(
        make_query_builder(PRIMARY),
        {"Stora gatan 1": [*address_queries, "Lund, Sweden"], None: ["Lund, Sweden"]},
    )
    check(
        make_query_builder(BACKUP),
        {"Stora gatan 1": [*address_queries, "Stora, Lund, Sweden", "Lund, Sweden"]},
    )
    check(
        make_query_builder(BACKUP),
        {" ": [" , Lund, Sweden", " , Sweden", "Lund, Sweden"]},
    )
