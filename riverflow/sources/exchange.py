"""Import and export of spatial tables as CSV with well-known text (WKT), for exchange with GIS tools.

Each file has one row per feature: its attributes, its coordinate reference system in ``crs`` and its geometry in
``wkt``. All pieces of a unit catchment or zone are combined into one multipolygon.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverflow.functions import geometry
from riverflow.operators.relational import with_columns_no_inline
from riverflow.sources.layers import GRID_CRS
from riverflow.sources.schemas import SCHEMAS
from riverflow.sources.text_files import read_csv_as_strings


class LayerSpec(NamedTuple):
    """A layer's key column and allowed geometry types."""

    key: str
    types: tuple[str, ...]


LAYERS = {
    "sites": LayerSpec("site_id", ("POINT",)),
    "reaches": LayerSpec("reach_id", ("POINT", "LINESTRING")),
    "unit_catchments": LayerSpec("reach_id", ("POLYGON", "MULTIPOLYGON")),
    "zones": LayerSpec("zone_name", ("POLYGON", "MULTIPOLYGON")),
}
_GEOMETRY_COLUMNS = ("x", "y", "vertices", "piece", "rings")


def _attribute_schema(layer: str) -> StructType:
    return StructType(
        [
            field
            for field in StructType.fromDDL(SCHEMAS[layer])
            if field.name not in _GEOMETRY_COLUMNS
        ]
    )


def to_features(df: DataFrame, layer: str) -> DataFrame:
    """Convert an input table to one row per feature for export. Multipart features use their first piece's attributes."""
    key = LAYERS[layer].key
    attribute_cols = _attribute_schema(layer).names
    to_wkt = geometry.well_known_text
    if layer == "sites":
        wkt = F.when(
            geometry.has_finite_coordinates(), to_wkt(F.struct("x", "y"), "point")
        )
    elif layer == "reaches":
        n_vertices = F.array_size("vertices")
        point_wkt = to_wkt(F.get("vertices", 0), "point")
        line_wkt = to_wkt("vertices", "line")
        wkt = F.when(n_vertices == 1, point_wkt).when(n_vertices > 1, line_wkt)
    else:
        pieces = F.sort_array(
            F.collect_list(
                F.when(
                    geometry.is_non_empty_geometry("rings"), F.struct("piece", "rings")
                )
            )
        )
        attribute_aggs = (
            F.min_by(name, "piece").alias(name)
            for name in attribute_cols
            if name != key
        )
        df = df.groupBy(key).agg(pieces["rings"].alias("parts"), *attribute_aggs)
        wkt = F.when(F.size("parts") > 0, to_wkt("parts", "multipolygon"))
    return df.select(*attribute_cols, F.lit(GRID_CRS).alias("crs"), wkt.alias("wkt"))


def read_features(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """Read and validate features, returning their attributes, ``wkt``, ``geometry_type``, ``parts`` and ``problem``.

    Columns are matched by name, ignoring case and order; only the key and ``wkt`` are required. ``parts`` is nested
    like a multipolygon for every geometry type. Invalid features have an error code in ``problem`` and null
    ``geometry_type`` and ``parts``.
    """
    raw_df = read_csv_as_strings(spark, path)
    spec = LAYERS[layer]
    input_cols = {name.lower() for name in raw_df.columns}
    if missing_cols := {spec.key, "wkt"} - input_cols:
        raise ValueError(
            f"{path} lacks the column {' and '.join(sorted(missing_cols))}"
        )

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in input_cols else F.lit(None).cast("string")

    casts = (
        col_or_null(field.name).try_cast(field.dataType).alias(field.name)
        for field in _attribute_schema(layer)
    )
    features = raw_df.select(
        *casts, col_or_null("wkt").alias("wkt"), col_or_null("crs").alias("crs")
    )
    features = with_columns_no_inline(features, geometry.parse_wkt("wkt"))

    geometry_type = F.col("geometry_type")
    has_open_ring = F.exists(
        F.flatten("parts"),
        lambda ring: F.get(ring, 0) != F.try_element_at(ring, F.lit(-1)),
    )
    error_code = (
        F.when(F.isnull(spec.key), "no_key")
        .when(F.trim(F.coalesce("wkt", F.lit(""))) == "", None)
        .when(F.upper("crs") != GRID_CRS, "other_crs")
        .when(F.isnull("parts"), "malformed")
        .when(~geometry_type.isin(*spec.types), "wrong_type")
        .when(geometry_type.endswith("POLYGON") & has_open_ring, "open_ring")
    )
    validated_cols = {
        name: F.when(F.isnull("problem"), F.col(name))
        for name in ("geometry_type", "parts")
    }
    return (
        features.withColumn("problem", error_code)
        .withColumns(validated_cols)
        .drop("crs")
    )


def to_table(features: DataFrame, layer: str) -> DataFrame:
    """Convert :func:`read_features` output to an input table, dropping null keys. Pieces are numbered from 0."""
    features = features.dropna(subset=LAYERS[layer].key)
    vertices = F.get(F.get("parts", 0), 0)
    if layer == "sites":
        features = features.withColumns(
            {axis: F.get(vertices, 0)[axis] for axis in "xy"}
        )
    elif layer == "reaches":
        features = features.withColumn("vertices", vertices)
    else:
        features = features.select(
            "*", F.posexplode_outer("parts").alias("piece", "rings")
        ).fillna({"piece": 0})
    return features.select(*StructType.fromDDL(SCHEMAS[layer]).names)


def scan_layer(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """Read features as the layer's input table. An invalid feature fails the job that reads it."""
    error_message = F.concat_ws(
        " ",
        F.lit(f"{path}: feature"),
        LAYERS[layer].key,
        F.lit("cannot be used:"),
        "problem",
    )
    is_valid = F.assert_true(F.isnull("problem"), error_message).isNull()
    return to_table(read_features(spark, path, layer).filter(is_valid), layer)


def describe_features(features: DataFrame, layer: str) -> DataFrame:
    """Return the WKT and geometry metrics for each feature from :func:`read_features`."""
    rings = F.flatten("parts")
    is_polygon = F.col("geometry_type").endswith("POLYGON")
    length = F.aggregate(
        rings, F.lit(0.0), lambda total, ring: total + geometry.line_length(ring)
    )
    area = F.aggregate(
        "parts",
        F.lit(0.0),
        lambda total, polygon: total + geometry.polygon_area(polygon),
    )
    metrics = {
        "n_parts": F.array_size("parts"),
        "n_vertices": F.array_size(F.flatten(rings)).cast("long"),
        "length_m": length,
        "area_m2": F.when(is_polygon, area),
    }
    return features.select(
        F.lit(layer).alias("layer"),
        F.col(LAYERS[layer].key).cast("string").alias("feature_key"),
        "geometry_type",
        "wkt",
        *(F.zeroifnull(metric).alias(name) for name, metric in metrics.items()),
        "problem",
    )
