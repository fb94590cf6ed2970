"""The declared schemas of the input tables. Flow is in m3/s, volume in m3, x and y in EPSG:2193 metres."""

from pyspark.sql.types import StructType

POINT = "struct<x:double,y:double>"
LINE = f"array<{POINT}>"
POLYGON = f"array<{LINE}>"

SCHEMAS = {
    "site_list": "site string",
    "sites": "site_id string, site_name string, x double, y double, zone_group string, zone_name string",
    "dataset_types": "dataset_id bigint, feature_code int, measurement_code int, collection_code int, data_code int",
    "series_summary": "site_id string, dataset_id bigint, from_date date, to_date date",
    "daily_values": "site_id string, dataset_id bigint, obs_date date, reading double, loaded_at timestamp",
    "usage_monthly": "wap string, water_use string, month_end date, restr_allo double, used_volume double",
    "consents": (
        "consent_id string, wap string, consent_status string, water_use string, "
        "from_date date, to_date date, annual_volume double, conditions string"
    ),
    "restrictions": "consent_id string, restr_date date, allowed_fraction double",
    "reaches": f"reach_id bigint, downstream_id bigint, vertices {LINE}",
    "unit_catchments": f"reach_id bigint, piece int, rings {POLYGON}",
    "zones": f"zone_name string, zone_group string, piece int, rings {POLYGON}",
    "met_observations": (
        "station_id string, observed_property string, result_time timestamp_ntz, reading double, "
        "lon double, lat double, uom string, sensor string"
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def find_schema_mismatches(table_name: str, actual_schema: StructType) -> list[str]:
    """List missing columns and type mismatches against the table's declared schema. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in StructType.fromDDL(SCHEMAS[table_name]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{table_name}.{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{table_name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return errors
