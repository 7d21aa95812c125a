"""Input table schemas and the column groups used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

ROW_ORDER = "source_ref"
KEY = "accident_index"
YEAR = "accident_year"
EASTING = "location_easting_osgr"
NORTHING = "grid_northing"
FORCE = "police_force"
DISTRICT = "local_authority_district"
VEHICLES = "number_of_vehicles"
CASUALTIES = "number_of_casualties"
SURFACE = "road_surface_conditions"
OFFICER_ATTENDED = "did_police_officer_attend_scene_of_accident"
LSOA = "lsoa_of_accident_location"

COORDINATES = (EASTING, NORTHING)
COUNT_COLUMNS = (VEHICLES, CASUALTIES)
MEASURES = (VEHICLES, CASUALTIES, "speed_limit", EASTING, NORTHING)
ROAD_NUMBERS = ("first_road_number", "second_road_number")
AUTHORITY_COLUMNS = (
    DISTRICT,
    "local_authority_ons_district",
    "local_authority_highway",
)
SEVERITIES = ("Slight", "Serious", "Fatal")

# Label-encoded as integers, each with a code-to-label lookup.
CODED_COLUMNS = (
    FORCE,
    "day_of_week",
    *AUTHORITY_COLUMNS,
    "pedestrian_crossing_physical_facilities",
    "light_conditions",
    "weather_conditions",
    SURFACE,
    "special_conditions_at_site",
    "carriageway_hazards",
    OFFICER_ATTENDED,
    "trunk_road_flag",
)

# One-hot encoded as one 0/1 column per label.
ONE_HOT_COLUMNS = (
    "accident_severity",
    "first_road_class",
    "road_type",
    "junction_control",
    "second_road_class",
    "pedestrian_crossing_human_control",
    "urban_or_rural_area",
)

# Scaled to [0, 1]. Casualties are left unscaled because the reports sum them.
SCALED_COLUMNS = (VEHICLES, "speed_limit")

# Report labels for a null grouping key and for the total across all groups.
NULL_GROUP_LABEL = "(none)"
ALL_GROUPS_LABEL = "(all)"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_RECORD_TYPES = {
    "accident_index": TEXT,
    "accident_year": INT,
    "location_easting_osgr": DOUBLE,
    "grid_northing": DOUBLE,
    "police_force": TEXT,
    "accident_severity": TEXT,
    "number_of_vehicles": INT,
    "number_of_casualties": INT,
    "accident_date": TEXT,
    "day_of_week": TEXT,
    "accident_time": TEXT,
    "local_authority_district": TEXT,
    "local_authority_ons_district": TEXT,
    "local_authority_highway": TEXT,
    "first_road_class": TEXT,
    "first_road_number": TEXT,
    "road_type": TEXT,
    "speed_limit": INT,
    "junction_detail": TEXT,
    "junction_control": TEXT,
    "second_road_class": TEXT,
    "second_road_number": TEXT,
    "pedestrian_crossing_human_control": TEXT,
    "pedestrian_crossing_physical_facilities": TEXT,
    "light_conditions": TEXT,
    "weather_conditions": TEXT,
    "road_surface_conditions": TEXT,
    "special_conditions_at_site": TEXT,
    "carriageway_hazards": TEXT,
    "urban_or_rural_area": TEXT,
    "did_police_officer_attend_scene_of_accident": TEXT,
    "trunk_road_flag": TEXT,
    "lsoa_of_accident_location": TEXT,
}

RECORD_SCHEMA = _build_schema(**_RECORD_TYPES)
RECORD_COLUMNS = tuple(_RECORD_TYPES)
TEXT_COLUMNS = tuple(
    name for name, data_type in _RECORD_TYPES.items() if data_type == TEXT
)

TABLE_SCHEMAS = {
    "accidents": _build_schema(source_ref=LONG, **_RECORD_TYPES),
    "accident_updates": _build_schema(
        update_id=LONG,
        received_at=TimestampNTZType(),
        change_type=TEXT,
        **_RECORD_TYPES,
    ),
    "accident_csv_lines": _build_schema(line_id=LONG, file_name=TEXT, line_text=TEXT),
    "coded_accidents": _build_schema(
        archive_ref=LONG,
        accident_index=TEXT,
        accident_date=TEXT,
        accident_time=TEXT,
        number_of_vehicles=INT,
        number_of_casualties=INT,
        speed_limit=INT,
        **dict.fromkeys(CODED_COLUMNS, LONG),
    ),
    "code_labels": _build_schema(column_name=TEXT, code=LONG, label=TEXT),
    "population_pages": _build_schema(page_id=LONG, url=TEXT, html=TEXT),
    "census_areas": _build_schema(entry_no=LONG, area_name=TEXT, population_text=TEXT),
    "name_aliases": _build_schema(raw_name=TEXT, standard_name=TEXT, applies_to=TEXT),
}


def extra_columns(accidents_df: DataFrame) -> list[str]:
    """Return the columns that are not declared in the accidents schema."""
    return [
        name
        for name in accidents_df.columns
        if name not in (ROW_ORDER, *RECORD_COLUMNS)
    ]


class SchemaError(ValueError):
    """Raised when an input is missing a declared column or has a type mismatch."""


def enforce_schema(
    df: DataFrame, table_name: str, keep_extra_columns: bool = False
) -> DataFrame:
    """Validate ``df`` against the schema of ``table_name`` and select the declared columns.

    Raises ``SchemaError`` listing every mismatch. With ``keep_extra_columns``, a valid DataFrame
    is returned unchanged.
    """
    expected_schema = TABLE_SCHEMAS[table_name]
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'absent')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(
            f"Input for {table_name} does not fit its schema: {'; '.join(mismatches)}"
        )
    return (
        df
        if keep_extra_columns or df.columns == expected_schema.names
        else df.select(*expected_schema.names)
    )
