"""Small test tables in which nearly every row is an edge case. All data, including malformed pages and files, is synthetic."""

import json
import random

from meritatlas.sources.statistics_files import HEADER_NAMES
from tests.support import timestamp_at

SCHOOL_IDS = [f"{number:08d}" for number in range(1, 70)] + [
    "7",
    "7.0",
    " 7",
    "å",
    "Ａ",
    "\U0001f393",
]
MUNICIPALITIES = [
    "Lund",
    "Lund",
    "Lund",
    "Åre",
    "Ystad",
    "LUND",
    " Lund",
    "",
    None,
    "nan",
    "B|Lund",
]
ADDRESSES = [
    "Stora gatan 1",
    "Stora gatan 1",
    " Torget 2 ",
    "A|B",
    "A",
    "None",
    "Lund",
    "-",
    " ",
    'Gränd "3", uppg\\ B',
    "Rad 1\r\nRad 2",
    "Ö-vägen 4 \U0001f393",
]
SCHOOL_NAMES = [
    "Norra skolan",
    None,
    "",
    ' Södra; "nya", <b>&\\ ',
    "Två\nrader",
    "#1 %s {name}",
    "\U0001f393",
]
OWNER_TYPES = [
    "Enskild",
    "Enskild",
    "Kommunal",
    "Kommunal",
    "enskild",
    "Kommunal ",
    "Statlig",
    "Unknown",
    "",
    None,
]
VALID_NUMBERS = [
    " 250 ",
    "231,45\t",
    *"231,5 231.50 2315e-1 249,99 200, ,5 +199,95 0,25 -3 0 1E3".split(),
]
INVALID_NUMBERS = [
    None,
    "",
    ".",
    "..",
    "~100",
    "1.234,5",
    "1d",
    "nan",
    "inf",
    "1e999",
    "0x1p3",
    "1 2",
    " 12",
    "١٢",
]
VALID_POINTS = [
    [55.7, 13.19],
    [55.7, 13.19, 9.0],
    [55.7005, 13.19],
    [55.72, 13.2],
    [63.4, 13.08],
    [13.19, 55.7],
    [0.0, 0.0],
    [-0.0, 0.0],
    [90.0, 180.0],
    [-90.0, -180.0],
    [10.0, 179.9999],
    [10.0, -179.9999],
]
INVALID_POINTS = [
    None,
    [],
    [55.7],
    [None, 13.0],
    [55.7, None],
    [90.1, 0.0],
    [0.0, -181.0],
]
PAGE_TEMPLATES = [
    "<dl><dt>Adress</dt>\n<dd> {} </dd></dl>",
    "<p> Adress&nbsp;\r\n\t{}\r\n</p>",
    "Adress\n-\nAdress\n{}\n",
    "<p title='Adress: x'>Adress: {}<br>Ort</p>",
    "<SCRIPT type=x>if (a<b) '</p>\nAdress\nMallgatan 0\n'</Script >"
    "<!-- Adress: x --><style>\nAdress\np {{}}</style>Adress\n\n {}",
    "<scripted>Adressen finns</scripted> &amp;lt; &lt;b&gt; 1 < 2 & &#228;&#xE4;&#127891;&NotEqualTilde;",
    "Adress\n\U0001f393\U0001f393\U0001f393\nslut",
    "<h1>Kontakt</h1><script>Adress: {}",
    "text <!-- Adress: {}",
    "text <a href='Adress: x",
    "Adress:",
    "Adress \n ",
    "",
]
URL_TEMPLATES = [
    "https://schools.example/unit?schoolUnitID={}",
    "https://schools.example/unit?schoolUnitID={}",
    "https://schools.example/unit?a=?&schoolUnitID={}&schoolUnitID=9#top",
    "https://schools.example/unit?oldschoolUnitID={}",
    "https://schools.example/unit#x?schoolUnitID={}",
    "https://schools.example/unit?schoolUnitID=&schoolUnitID={}",
]
FILE_WITH_NUMERIC_IDS = {
    "file_id": -1,
    "kind": "address",
    "saved_at": timestamp_at(1),
    "body": json.dumps(
        {**{f"{number}.0": f"Gatan {number}" for number in range(60, 75)}, "061": None}
    ),
}


def build_tables(seed=1):
    rng = random.Random(seed)
    cache_keys = sorted(
        {
            f"{address}|{'nan' if municipality is None else municipality}"
            for address in ADDRESSES
            for municipality in MUNICIPALITIES
        }
    )
    return {
        "school_results": [
            {"row_id": row_id, **_random_school(rng)}
            for row_id in rng.sample(range(-20, 900), 320)
        ],
        "stat_lines": [
            line for file_index in range(14) for line in _random_export(rng, file_index)
        ],
        "school_pages": _with_duplicates(
            rng, [_random_fetch(rng, fetch_id) for fetch_id in range(420)]
        ),
        "geocoder_calls": _with_duplicates(
            rng, [_random_call(rng, call_id) for call_id in range(500)]
        ),
        "address_cache": [
            {"school_id": school_id, "address": rng.choice([*ADDRESSES, None, ""])}
            for school_id in rng.sample(SCHOOL_IDS, 45)
        ],
        "coord_cache": [
            {
                "cache_key": key,
                "coords": rng.choice(
                    [*VALID_POINTS, *VALID_POINTS, *INVALID_POINTS, [float("nan"), 1.0]]
                ),
            }
            for key in rng.sample(cache_keys, len(cache_keys) * 2 // 3)
        ],
        "cache_files": [
            *(_random_cache_file(rng, file_id, cache_keys) for file_id in range(60)),
            FILE_WITH_NUMERIC_IDS,
        ],
        "municipalities": [
            {
                "municipality": "Lund",
                "county": "Söder",
                "centre_lat": 55.7,
                "centre_lon": 13.2,
            },
            {
                "municipality": "Ystad",
                "county": "Söder",
                "centre_lat": 55.43,
                "centre_lon": 13.82,
            },
            {
                "municipality": "Åre",
                "county": "Norr",
                "centre_lat": 63.4,
                "centre_lon": 13.1,
            },
            {
                "municipality": "Tvilling",
                "county": "Norr",
                "centre_lat": 63.4,
                "centre_lon": 13.1,
            },
        ],
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=40) + [rows[0]] * 30
    rng.shuffle(rows)
    return rows


def _random_numeric_field(rng):
    return rng.choice(
        rng.choice(
            [
                VALID_NUMBERS,
                INVALID_NUMBERS,
                *[[f"{rng.uniform(1, 340):.1f}".replace(".", ",")]] * 3,
            ]
        )
    )


def _random_school(rng):
    return {
        "school_id": rng.choice([*SCHOOL_IDS, *[SCHOOL_IDS[0]] * 20, None, ""]),
        "school_name": rng.choice(SCHOOL_NAMES),
        "municipality": rng.choice(MUNICIPALITIES),
        "owner_type": rng.choice(OWNER_TYPES),
        "owner_name": rng.choice(["Kedjan AB", "kedjan ab", "Lunds kommun", "", None]),
        **{
            name: _random_numeric_field(rng)
            for name in ("pupils_raw", "passed_raw", "eligible_raw", "merit_raw")
        },
    }


def _random_export(rng, file_index):
    def format_csv_field(text):
        text = (text or "").replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if ";" in text or '"' in text or rng.random() < 0.1
            else text
        )

    dropped_column = {
        1: "owner_type",
        2: "merit_raw",
        3: "owner_type",
        4: "school_name",
    }.get(file_index)
    columns = rng.sample(
        [name for name in HEADER_NAMES if name != dropped_column],
        len(HEADER_NAMES) - bool(dropped_column),
    )
    header_suffix = rng.choice(["", ";", ";Skolkommun"])
    lines = [
        "﻿Uttag",
        "",
        "Skola;Skol-enhetskod",
        "x",
        "",
        ";".join(format_csv_field(HEADER_NAMES[c]) for c in columns) + header_suffix,
    ]
    for _ in range(45):
        school = _random_school(rng)
        line = ";".join(
            format_csv_field(school[name])
            for name in columns[: rng.choice([None] * 8 + [4, 7])]
        )
        lines += rng.choice(
            [[line]] * 8
            + [
                [line, line],
                [line + ";"],
                [line + ";;"],
                [""],
                [" "],
                ["Källa: registret"],
            ]
        )
    file_metadata = {
        "file_name": f"{rng.choice(['a', 'B', 'å'])}{file_index}.csv",
        "school_year": [2019, 2021, 2022, 2023][file_index % 4],
        "published_at": timestamp_at(rng.randrange(2)),
    }
    rows = [
        {**file_metadata, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]
    return {5: rows[:3], 6: rows[:5] + rows[6:], 7: rows[:6]}.get(file_index, rows)


def _random_fetch(rng, fetch_id):
    status = rng.choice([200] * 8 + [301, 302, 301, 302, 204, 399, 404, 500, None])
    return {
        "fetch_id": fetch_id,
        "url": rng.choice(URL_TEMPLATES).format(
            rng.choice([*SCHOOL_IDS, *[SCHOOL_IDS[1]] * 30])
        ),
        "fetched_at": timestamp_at(
            rng.randrange(150) * 600 + rng.choice([0, 0, 0, 0.000001, 17.5])
        ),
        "worker_id": rng.choice([1, 1, 1, 2, 3]),
        "status": status,
        "elapsed_ms": rng.choice([None, 5, 2**31 - 1]),
        "redirect_url": rng.choice(
            [
                None,
                *(url.format(rng.choice(SCHOOL_IDS[:25])) for url in URL_TEMPLATES[:4]),
            ]
        ),
        "html": rng.choice(
            [
                None,
                *(
                    page.format(rng.choice(ADDRESSES))
                    for page in PAGE_TEMPLATES + PAGE_TEMPLATES[:4] * 3
                ),
            ]
        ),
    }


def _random_call(rng, call_id):
    def random_point():
        return (
            rng.choice(
                [*VALID_POINTS, *VALID_POINTS, *INVALID_POINTS[3:], [float("nan"), 0.0]]
            )
        )[:2]

    address = rng.choice(ADDRESSES)
    municipality = rng.choice([name for name in MUNICIPALITIES if name is not None])
    query = rng.choice(
        [f"{address}, {municipality}"] * 12
        + [address, f"Stora, {municipality}", municipality]
    )
    matches = [
        {"geometry": {"location": dict(zip(("lat", "lng"), random_point()))}}
        for _ in range(2)
    ]
    return {
        "call_id": call_id,
        "provider": rng.choice(["primary", "backup", "primary", "backup", "Primary"]),
        "query_text": rng.choice([f"{query}, Sweden"] * 20 + [""]),
        "requested_at": timestamp_at(
            rng.randrange(4) * 43_200 + rng.choice([-0.000001, 0, 0.5])
        ),
        "worker_id": rng.choice([1, 2]),
        "status": rng.choice(["OK", "OK", "OK", "OK", "ok", "EMPTY", "THROTTLED"]),
        "elapsed_ms": rng.choice([None, 80]),
        "results": rng.choice(
            [matches] * 5 + [None, [], [None, *matches], [{"geometry": None}]]
        ),
        "place": rng.choice(
            [dict(zip(("latitude", "longitude"), random_point()))] * 4 + [None]
        ),
    }


def _random_cache_file(rng, file_id, cache_keys):
    kind = rng.choice(["address", "coord", "address", "coord", "Address"])
    if kind == "coord":
        entries = [
            (
                rng.choice([*cache_keys, "x.0"]),
                rng.choice([*VALID_POINTS, *INVALID_POINTS, [56, 13]]),
            )
            for _ in range(8)
        ]
    else:
        school_ids = [
            rng.choice([*SCHOOL_IDS, ""]) + rng.choice(["", "", ".0", ".0.0"])
            for _ in range(8)
        ]
        entries = [
            (school_id, rng.choice([*ADDRESSES, None, "", "null"]))
            for school_id in school_ids
        ]
    entries.append((entries[0][0], entries[1][1]))
    ensure_ascii = rng.random() < 0.5
    body = (
        "{\n"
        + ",\n".join(
            json.dumps({key: value}, ensure_ascii=ensure_ascii)[1:-1]
            for key, value in entries
        )
        + "\n}"
    )
    empty_bodies = [None, "", "{}", "null"]
    malformed_bodies = [
        body[:-1],
        body[:40],
        body + "x",
        body + body,
        body + "]",
        f"[{body}]",
        "{'a': null}",
    ]
    bodies = [body] * 16 + empty_bodies + malformed_bodies
    return {
        "file_id": file_id,
        "kind": kind,
        "saved_at": timestamp_at(rng.randrange(3)),
        "body": rng.choice(bodies),
    }
