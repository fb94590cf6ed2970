"""Map layers stored as Parquet tables, with a nested ``geometry`` column whose metadata holds the CRS."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverflow.functions.geometry import has_finite_coordinates, well_known_text

GRID_CRS = "EPSG:2193"


class Layer(NamedTuple):
    """Stored features with their geometry type (point, line or polygon) and coordinate reference system."""

    features: DataFrame
    kind: str
    crs: str

    @classmethod
    def of(cls, features: DataFrame) -> "Layer":
        """Build a layer from features whose ``geometry`` column still has the metadata it was written with."""
        metadata = features.schema["geometry"].metadata
        return cls(features, metadata["kind"], metadata["crs"])

    def vertices(self) -> Column:
        """Return each feature's vertices as a flat array, empty if its geometry is null."""
        geometry = F.col("geometry")
        flattened = {
            "point": F.array(geometry),
            "line": geometry,
            "polygon": F.flatten(geometry),
        }[self.kind]
        return F.when(geometry.isNotNull(), flattened).otherwise(F.array())

    def as_text(self) -> DataFrame:
        """Replace ``geometry`` with well-known text in ``wkt``, suitable for CSV export to desktop GIS tools."""
        return self.features.withColumn(
            "wkt", well_known_text("geometry", self.kind)
        ).drop("geometry")


def write_geometry(features: DataFrame, path: str, crs: str = GRID_CRS) -> StructType:
    """Write a layer of polygons (``rings``), lines (``vertices``) or points (``x``, ``y``) and return its schema."""
    if "rings" in features.columns:
        geometry_type = "polygon"
        df = features.withColumnRenamed("rings", "geometry")
    elif "vertices" in features.columns:
        geometry_type = "line"
        df = features.withColumnRenamed("vertices", "geometry")
    else:
        geometry_type = "point"
        df = features.withColumn(
            "geometry", F.when(has_finite_coordinates(), F.struct("x", "y"))
        )
    df = df.withMetadata("geometry", {"kind": geometry_type, "crs": crs})
    df.write.parquet(path)
    return df.schema


def read_geometry(
    spark: SparkSession, path: str, filters: Mapping[str, Sequence[Any]] | None = None
) -> Layer:
    """Read a layer, applying optional ``filters`` that map column names to allowed values."""
    features = spark.read.parquet(path)
    for name, values in (filters or {}).items():
        features = features.filter(F.col(name).isin(*values))
    return Layer.of(features)
