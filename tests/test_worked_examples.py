"""Tests against hand-computed results, covering ties, nulls and boundary values."""

from __future__ import annotations

from datetime import date

import pytest

from kerbstone.jobs import get_all_jobs
from kerbstone.schema import CASUALTIES, DISTRICT, FORCE, SURFACE, VEHICLES, YEAR
from tests.comparing import rows
from tests.made_up import accidents, to_csv_line, record, write_tables

JOBS = get_all_jobs()


def table(columns, *values):
    return [dict(zip(columns, row)) for row in values]


def records(columns, *values):
    return accidents(*(record(**overrides) for overrides in table(columns, *values)))


ALIASES = table(
    ("raw_name", "standard_name", "applies_to"), ("Old", "Brook", "accident")
)

# The casualty counts are 1, 1, 2, 3, 3 and 13, so their 10th and 90th percentiles are 1 and 8.
ARCHIVE = {
    "coded_accidents": table(
        (
            "archive_ref",
            DISTRICT,
            "accident_time",
            "accident_date",
            SURFACE,
            "day_of_week",
            CASUALTIES,
        ),
        (1, 0, "0:00", "1999-01-31", 0, 0, 1),
        (2, 1, "00:59", "1/2/1998", 0, 0, 13),
        (3, 2, "23:59", "31/01/1997", 1, 0, 2),
        (4, 2, "24:00", "29/02/1999", 9, 0, 3),
        (5, 9, None, None, None, 1, 3),
        (6, None, "1:0", "1999-12-31", 2, None, None),
        (7, 3, "", "2/2/1999", 1, 9, 1),
    ),
    "code_labels": table(
        ("column_name", "code", "label"),
        *(
            (DISTRICT, *pair)
            for pair in enumerate(["Brook", "Brook", "Ashby", "ashby", "Unused"])
        ),
        *((SURFACE, *pair) for pair in enumerate(["Wet", "Dry", "Ice"])),
        *(("day_of_week", *pair) for pair in enumerate(["Monday", "Friday"])),
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_recode_archive_includes_current_labels_in_encoding(run):
    current_rows = records([DISTRICT], ["Aa"], ["Old"], ["Data missing"], [None])
    recoded_df = run(
        "recode_archive", **ARCHIVE, accidents=current_rows, name_aliases=ALIASES
    )
    # The combined district labels are Aa, Ashby, Brook, Unused and ashby.
    assert dict(rows(recoded_df.select("archive_ref", DISTRICT))) == dict(
        enumerate([2, 2, 1, 1, None, None, 4], start=1)
    )


def test_iso_week_numbers_at_year_boundary(run):
    expected_weeks = {
        "1/1/2000": 52,
        "2/1/2000": 52,
        "3/1/2000": 1,
        "2001-12-31": 1,
        "2/1/2005": 53,
        "": None,
    }
    result_df = run(
        "calendar_features", accidents=records(["accident_date"], *zip(expected_weeks))
    )
    assert [
        week for _, week in rows(result_df.select("source_ref", "week_number"))
    ] == [*expected_weeks.values()]


def test_weekly_trend_counts_empty_weeks_as_zero(run):
    days = [
        "27/12/1999",
        "2/1/2000",
        "3/1/2000",
        "17/1/2000",
        "24/1/2000",
        "24/1/2000",
        None,
    ]
    data = [
        *(("North", day) for day in days),
        (None, "3/1/2000"),
        ("missing", "3/1/2000"),
    ]
    assert rows(
        run("weekly_force_trend", accidents=records([FORCE, "accident_date"], *data))
    ) == [
        ("North", date(1999, 12, 27), 52, 2, 2, 0.5),
        ("North", date(2000, 1, 3), 1, 1, -1, 0.75),
        ("North", date(2000, 1, 17), 3, 1, 1, 1),
        ("North", date(2000, 1, 24), 4, 2, 1, 1),
    ]


def test_rollup_deduplicates_by_accident_index(run):
    accident_rows = records(
        ("accident_index", FORCE, DISTRICT, "accident_severity", CASUALTIES, VEHICLES),
        ("A", "North", "Old", "Fatal", 2, 1),
        ("A", "South", "Ashby", "Slight", 9, 9),
        ("B", "North", "Brook", "fatal", None, 3),
        ("C", None, "Data missing", "Fatal", None, None),
        (None, "North", "Brook", "Fatal", 9, 9),
    )
    assert rows(
        run("force_district_rollup", accidents=accident_rows, name_aliases=ALIASES)
    ) == [
        ("district", "(none)", "(none)", 1, 1, 0, 0),
        ("district", "North", "Brook", 2, 1, 2, 4),
        ("force", "(none)", "(all)", 1, 1, 0, 0),
        ("force", "North", "(all)", 2, 1, 2, 4),
        ("total", "(all)", "(all)", 3, 2, 2, 4),
    ]


def test_accident_rates_break_ties_by_name_and_are_null_without_population(run):
    entries = [("Brook", "2,000"), (" Ashby", "1000"), ("Ashby", "5"), ("Zero", "0")]
    census_rows = table(
        ("entry_no", "area_name", "population_text"),
        *((n, *e) for n, e in enumerate(entries)),
    )
    accident_rows = records(
        (DISTRICT, "accident_date", CASUALTIES),
        *(
            (name, "31/12/2000", 1)
            for name in ("Old", "Brook", "Ashby", "Zero", "Nowhere", None)
        ),
        ("Brook", "1/1/2001", None),
        ("Brook", "31/2/2001", 1),
    )
    rates_df = run(
        "district_accident_rates",
        accidents=accident_rows,
        census_areas=census_rows,
        name_aliases=ALIASES,
    )
    assert rows(rates_df) == [
        ("Ashby", 2000, 1, 1, 1000, 100, 1),
        ("Brook", 2000, 2, 2, 2000, 100, 2),
        ("Brook", 2001, 1, 0, 2000, 50, 1),
        ("Nowhere", 2000, 1, 1, None, None, None),
        ("Zero", 2000, 1, 1, 0, None, None),
    ]


def test_drift_compares_only_consecutive_years(run):
    years = {
        2000: ["B", "B", "C", "D"],
        2001: ["A", "B", "D", "D", None, "missing"],
        2003: ["A"],
    }
    accident_rows = records(
        (YEAR, FORCE),
        (None, "E"),
        *((y, f) for y, forces in years.items() for f in forces),
    )
    drift_df = run("label_drift_by_year", accidents=accident_rows).where(
        f"column_name = '{FORCE}'"
    )
    # A is added, C is removed, and B moves from code 0 to 1. All four proportions change by 0.25.
    assert rows(drift_df) == [(FORCE, 2001, 1, 1, 1, 0.5)]


def test_hotspots_merge_diagonal_cells_at_exactly_twice_the_mean(run):
    locations = [
        *[(1999.9, 2000.0, 2)] * 4,
        *[(2000.0, 1999.9, None)] * 4,
        *[(4000.0, 1000.0, None)] * 4,
        *((3000.0, 1000.0 * n, 5) for n in range(1, 7)),
        *[(0.0, 1000.0, 5), (1000.0, 10_000_000.0, 5), (None, 1000.0, 5)],
    ]
    data = records(("location_easting_osgr", "grid_northing", CASUALTIES), *locations)
    assert rows(run("accident_hotspots", accidents=data)) == [
        (1, 2, 2, 8, 8),
        (4, 1, 1, 4, 0),
    ]
