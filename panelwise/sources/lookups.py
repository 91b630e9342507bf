"""Small lookups: area lists and the room-type seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROOM_TYPE_SCHEMA = T.StructType([
    T.StructField("room_type", T.StringType()),
    T.StructField("room_type_label", T.StringType()),
    T.StructField("room_category", T.StringType()),
])


def load_area_lists(areas: DataFrame) -> DataFrame:
    """District/subdistrict lists of all cities as ``city, district, subdistrict``.

    Lines whose subdistrict is NULL or blank are dropped; other values are
    kept untrimmed and repeated lines stay.
    """
    return (areas.filter(F.col("neighbourhood").isNotNull() & (F.trim(F.col("neighbourhood")) != ""))
            .select(F.col("city").cast("string"),
                    F.col("neighbourhood_group").cast("string").alias("district"),
                    F.col("neighbourhood").cast("string").alias("subdistrict")))


def load_room_types(room_types: DataFrame) -> DataFrame:
    """The room-type lookup with its declared string columns."""
    return room_types.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ROOM_TYPE_SCHEMA])
