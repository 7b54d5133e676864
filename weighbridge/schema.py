"""Schemas for raw and curated motorcycle records."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

KEY_COLUMNS = ("make", "model", "year")
REQUIRED_COLUMNS = (*KEY_COLUMNS, "type")

# Optional attributes returned by the API, in the target table's column order.
OPTIONAL_COLUMNS = tuple("""
    bore_stroke clutch compression cooling displacement dry_weight emission engine frame
    front_brakes front_suspension front_tire front_wheel_travel fuel_capacity fuel_consumption
    fuel_control fuel_system gearbox ground_clearance ignition lubrication power rear_brakes
    rear_suspension rear_tire rear_wheel_travel seat_height starter top_speed torque total_height
    total_length total_weight total_width transmission valves_per_cylinder wheelbase
    """.split())

RAW_COLUMNS = (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
DETAIL_COLUMNS = tuple(name for name in RAW_COLUMNS if name not in KEY_COLUMNS)

# The unit that follows the number in each measure string, as in "187.4 kg (413.1 pounds)".
WEIGHT_UNITS = {"dry_weight": "kg", "total_weight": "kg"}
MEASURE_UNITS = {
    **WEIGHT_UNITS,
    "displacement": "ccm",
    "power": "HP",
    "torque": "Nm",
    "top_speed": "km/h",
    "fuel_capacity": "litres",
    "seat_height": "mm",
    "wheelbase": "mm",
    "ground_clearance": "mm",
}


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def prepend_fields(schema: StructType, /, **types: DataType) -> StructType:
    """Return `schema` with the given nullable columns prepended."""
    return StructType([*struct_of(**types), *schema])


_RAW_TYPES = dict.fromkeys(RAW_COLUMNS, StringType())
_PARSED_TYPES = {
    "year": IntegerType(),
    "dry_weight_kg": DoubleType(),
    "total_weight_kg": DoubleType(),
}

RAW_SCHEMA = struct_of(**_RAW_TYPES)
CURATED_SCHEMA = struct_of(**(_RAW_TYPES | _PARSED_TYPES))
CURATED_COLUMNS = tuple(CURATED_SCHEMA.names)
TARGET_SCHEMA = StructType(
    [
        StructField(
            field.name, field.dataType, nullable=field.name not in REQUIRED_COLUMNS
        )
        for field in CURATED_SCHEMA
    ]
)
