"""Test data builders. All data is synthetic, including the deliberately corrupted text."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from kerbstone.schema import CODED_COLUMNS, RECORD_COLUMNS, TABLE_SCHEMAS

Record = dict[str, Any]

NAN, INFINITY = float("nan"), float("inf")
LONG_NOTE = 'Lane "2" shut, see sketch\\sheet 2,\nsecond visit: café ≈ 4° 🚧 ' * 60

DISTRICTS = [
    *["Ashby"] * 8,
    "Ashby ",
    "ASHBY",
    "Ashbie",
    "Brook, City of",
    "Old Brook",
    "City of Brook",
    "Northampton",
    "Fen Coastal",
    "St. Ives",
    "M\N{LATIN SMALL LETTER O WITH CIRCUMFLEX}n",
    "Mo\N{COMBINING CIRCUMFLEX ACCENT}n",
    "Nowhere",
    "Zero",
]

# The first value of each column is a valid default; the rest cover edge cases and bad data.
COLUMN_VALUES: dict[str, list[Any]] = {
    "accident_index": ["K0"],
    "accident_year": [2000, 2000, 2001, 2001, 2003],
    "location_easting_osgr": [
        5000.0,
        5060.0,
        5100.0,
        5100.5,
        6999.9,
        9e3,
        0,
        -3,
        NAN,
        INFINITY,
    ],
    "grid_northing": [7000.0, 7000.0, 7080.0, 8000.0, 12_000_000.0, 0.0, NAN],
    "police_force": [
        "North",
        "North",
        "South",
        "south",
        "(none)",
        "🚓",
        "\N{FULLWIDTH TILDE}",
    ],
    "accident_severity": ["Slight", "Slight", "Serious", "Fatal", "slight"],
    "number_of_vehicles": [2, *[1, 2, 2, 3] * 12, 0, -1, 9, 30, 400],
    "number_of_casualties": [1, *[1, 1, 2, 3] * 6, 0, -1, 7, 50],
    "accident_date": [
        *["03/02/2000", "3/2/2000", "2000-02-03", "01/01/2000"],
        *["31/02/2001", "2000-2-3", "03/02/2000 ", "03/02/2000\n", "1/1/0999"],
        *["2000-10-08", "29/02/2000", "31/12/9999", "1/1/1000"],
    ],
    "day_of_week": ["Thursday", "Saturday", "Sunday", "saturday", "Sunday "],
    "accident_time": "12:00 12:10 12:11 0:0 00:01 4:59 05:00 24:00 7.30 7:60".split(),
    "local_authority_district": DISTRICTS,
    "local_authority_ons_district": DISTRICTS,
    "local_authority_highway": DISTRICTS,
    "first_road_class": ["A", "A", "B", "C", "Unclassified", "A (express)", "-1"],
    "first_road_number": [
        *["38", *["38.0", "7", "-2.5", "007"] * 5],
        *["1e3", " 38", "NaN", "38.", "٣٨"],
    ],
    "road_type": [
        "Single",
        '"Dual"',
        "One-way st.",
        "Ramp/`link`",
        "${user}",
        "very wide " * 15,
    ],
    "speed_limit": [30, 30, 60, 70, -1],
    "junction_detail": [
        "T junction",
        "No junction",
        "Crossroads",
        "Roundabout",
        "Ramp",
        "Drive",
    ],
    "junction_control": ["Give way", "Signal", "Data missing", "-1"],
    "second_road_class": ["A", "-1", "-1", "C", "Unclassified"],
    "second_road_number": ["17", *["0", "-1", "-1.0"] * 3, "minor road, no number"],
    "pedestrian_crossing_human_control": ["None", "Officer", None],
    "pedestrian_crossing_physical_facilities": ["None", "Zebra", "Island", None],
    "light_conditions": ["Daylight", "Dark, lamps lit"],
    "weather_conditions": ["Fine", "fine", "Rain ", "Missing", "NA", None],
    "road_surface_conditions": ["Dry", "Wet", "Ice"],
    "special_conditions_at_site": [
        "None",
        *["None", "Roadworks"] * 8,
        "Sign missing",
        LONG_NOTE,
    ],
    "carriageway_hazards": ["None", '"wide" load', " padded ", "back\\", "a\r\nb\rc"],
    "urban_or_rural_area": ["Urban", "Rural"],
    "did_police_officer_attend_scene_of_accident": ["Yes", "No", "By phone"],
    "trunk_road_flag": ["Trunk", "Non-trunk", None],
    "lsoa_of_accident_location": ["Q1", "Q2", "Q3", "-1", "-1", None],
}

MALFORMED_LINES = [
    "",
    " ",
    '"accident_index",x',
    '"accident"_index',
    "accident_index2" + "," * 32,
    "K1,2006,1.0",
    'K1,"never closed,' + "," * 31,
    '"ab""' + "," * 32,
    '"ab"cd"e' + "," * 32,
    'ab"cd' + "," * 32,
    "," * 32,
    "," * 33,
    "NA,N/A,nan,-1.#IND" + ',"NULL"' * 29,
    *(
        f"K1,{year}" + "," * 31
        for year in ("2006.0", "2147483648", "-2147483648", " 1", "+1")
    ),
    *(
        f"K1,,{easting}" + "," * 30
        for easting in ("1e3", "1.", "1d", "-0.50", "Infinity")
    ),
]


def record(**overrides: Any) -> Record:
    """Build a valid accident record and apply the given field overrides."""
    return {name: values[0] for name, values in COLUMN_VALUES.items()} | overrides


def accidents(*records: Record) -> list[Record]:
    """Assign each record a sequential `source_ref` in input order."""
    return [
        {"source_ref": source_ref} | row
        for source_ref, row in enumerate(records, start=1)
    ]


def message(
    update_id: int, day: int, change_type: str = "report", **overrides: Any
) -> Record:
    """Build an update message received on the given day of January 2005."""
    received_at = datetime(2005, 1, day)
    header = {
        "update_id": update_id,
        "received_at": received_at,
        "change_type": change_type,
    }
    return header | record(**overrides)


def page(*areas: tuple[str, str]) -> str:
    """Build an HTML page of the statistics site listing the given area names and populations."""
    table_rows = "".join(
        f'<tr><td><a href="#">{name}</a></td><td class="rpop prio3">{population}</td></tr>\n'
        for name, population in areas
    )
    return (
        '<html><section id="adminareas"><table id="tl"><tbody class="admin2">'
        f"{table_rows}</tbody></table></section>"
    )


def frame(spark: SparkSession, schema: str, *values: Any) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars if the schema has one column."""
    struct = StructType.fromDDL(schema)
    tuples = [value if isinstance(value, tuple) else (value,) for value in values]
    records = [dict(zip(struct.names, row)) for row in tuples]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_file(path: Path, table_name: str, records: list[Record]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, **tables: list[Record]) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[Record]]:
    """Generate small tables with many nulls, sentinels, ties, duplicates and malformed values."""
    rng = random.Random(seed)
    records = _make_edge_case_records(rng, 700)
    # Skew the data: a third of all rows are duplicates of one record.
    records += [record()] * 350
    rng.shuffle(records)
    accident_rows = accidents(*records)
    rng.shuffle(accident_rows)
    return {
        "accidents": accident_rows,
        "accident_updates": _make_edge_case_messages(rng),
        "accident_csv_lines": _make_edge_case_lines(rng),
        "coded_accidents": _make_edge_case_archive(rng),
        "code_labels": _make_edge_case_code_labels(),
        "population_pages": _make_edge_case_pages(),
        "census_areas": _make_edge_case_census(),
        "name_aliases": _make_aliases(),
    }


def _make_edge_case_records(rng: random.Random, count: int) -> list[Record]:
    def sample_value(values: list[Any]) -> Any:
        if rng.random() > 0.05:
            return rng.choice(values)
        return (
            rng.choice([None, "Data missing", ""])
            if isinstance(values[0], str)
            else None
        )

    records = []
    for _ in range(count):
        row = {name: sample_value(values) for name, values in COLUMN_VALUES.items()}
        if rng.random() < 0.7:
            day = datetime(2000, 12, 1) + timedelta(days=rng.randrange(120))
            row["accident_date"] = day.strftime("%d/%m/%Y")
        if records and rng.random() < 0.1:
            row = rng.choice(records) | {"grid_northing": row["grid_northing"]}
        records.append(
            row | {"accident_index": sample_value([f"K{rng.randrange(500)}"])}
        )
    return records


def _make_edge_case_messages(rng: random.Random) -> list[Record]:
    change_types = ["report", "report", "correction", "withdrawal"]
    update_ids = rng.sample(range(1000), 300)
    messages = [
        message(update_id, rng.randint(1, 12), rng.choice(change_types), **row)
        for update_id, row in zip(
            update_ids, _make_edge_case_records(rng, len(update_ids))
        )
    ]
    messages += [message(1000 + day, day, accident_date="2005-01-01") for day in (8, 9)]
    messages += rng.choices(messages, k=40) + [messages[-1]] * 170
    rng.shuffle(messages)
    return messages


def to_csv_line(
    row: Record, quoting: int = csv.QUOTE_MINIMAL, null_value: str = ""
) -> str:
    """Serialize a record as a single line of an input CSV file."""
    buffer = io.StringIO()
    values = (null_value if row[name] is None else row[name] for name in RECORD_COLUMNS)
    csv.writer(buffer, quoting=quoting).writerow(values)
    return " ".join(buffer.getvalue().splitlines())


def _make_edge_case_lines(rng: random.Random) -> list[Record]:
    options_by_file = {
        "a.csv": (csv.QUOTE_MINIMAL, ""),
        "b c+%20=é.csv": (csv.QUOTE_ALL, "NULL"),
    }
    lines = [("only header.csv", ",".join(RECORD_COLUMNS))]
    for name, options in options_by_file.items():
        texts = [
            to_csv_line(row, *options) for row in _make_edge_case_records(rng, 200)
        ] + MALFORMED_LINES
        rng.shuffle(texts)
        lines += [
            (name, text) for text in [",".join(RECORD_COLUMNS), *texts, *texts[:5]]
        ]
    lines += [("_no/header", text) for _, text in lines[5:9]]
    records = [
        {"line_id": line_id, "file_name": name, "line_text": text}
        for line_id, (name, text) in enumerate(lines)
    ]
    return rng.sample(records, len(records))


def _make_edge_case_archive(rng: random.Random) -> list[Record]:
    codes = [*[-1, 0, 1, 50] * 12, 2, 3, 4, 5, 6, 7, 8, 9, 10, 99, None]
    return [
        row
        | {"archive_ref": archive_ref}
        | {name: rng.choice(codes) for name in CODED_COLUMNS}
        for archive_ref, row in enumerate(_make_edge_case_records(rng, 600))
    ]


def _make_edge_case_code_labels() -> list[Record]:
    lookup_rows = [("other_column", 0, "Ashby")]
    for name in CODED_COLUMNS:
        labels = [
            label for label in dict.fromkeys(COLUMN_VALUES[name]) if label is not None
        ]
        labels_by_code = dict(enumerate([*labels[:-1], "Unused", ""], start=-1)) | {
            50: labels[0],
            70: "x",
        }
        lookup_rows += [(name, code, label) for code, label in labels_by_code.items()]
    return [dict(zip(("column_name", "code", "label"), row)) for row in lookup_rows]


def _make_edge_case_pages() -> list[Record]:
    pages = [
        page(("Ashby", "2,000"), ("West Fen", "7"), ("Zero", "0")),
        None,
        "<html><h1>Too many requests",
        page(),
        page(
            ("Ashby", "n/a"),
            ("&nbsp;Ashby\n", "1,000"),
            ("<b>South</b>ampton", "<b>2,174</b>"),
        ),
        page(
            ("East Fen", "5"),
            ("St Ives", "30"),
            ("M&ocirc;n", "1" * 18),
            ("A&amp;B", "1" * 19),
        ),
        page(("Nowhere", "9")).replace("adminareas", "settlements"),
    ]
    return [
        {"page_id": -index, "url": "https://census.example", "html": html}
        for index, html in enumerate(pages)
    ]


def _make_edge_case_census() -> list[Record]:
    entries = [
        ("Ashby", "c. 500"),
        ("\n Ashby\N{NO-BREAK SPACE}", " 1,000 "),
        ("Ashby", "2,000"),
        ("Southampton", "217,400"),
        ("East Fen", "5"),
        ("West Fen", "7"),
        ("St Ives", "30"),
        ("Brook", "1,000"),
        ("M\N{LATIN SMALL LETTER O WITH CIRCUMFLEX}n", "40"),
        ("Zero", "0"),
        ("Nowhere", "1" * 19),
        (None, "1"),
        ("Nowhere", None),
    ]
    return [
        {"entry_no": entry_no, "area_name": name, "population_text": population}
        for entry_no, (name, population) in enumerate(entries)
    ]


def _make_aliases() -> list[Record]:
    aliases = [
        ("Brook, City of", "City of Brook", "accident"),
        ("Old Brook", "Brook, City of", "accident"),
        ("Ashby ", "Ashby", "accident"),
        ("Zero", "Zero", "accident"),
        ("St Ives", "St. Ives", "page"),
        ("Nowhere", "Ashby", "page"),
    ]
    return [
        dict(zip(("raw_name", "standard_name", "applies_to"), row)) for row in aliases
    ]
