"""Column-level rules, all built from Spark SQL functions so they stay inside codegen."""

from tidewater.functions.labels import zone_label
from tidewater.functions.nulls import NULL_MARKERS, null_markers_to_null
from tidewater.functions.timestamps import (
    TIMESTAMP_FORMAT,
    is_valid_timestamp_text,
    parse_timestamp_lenient,
    parse_timestamp_strict,
    parse_timestamps,
)
from tidewater.functions.types import apply_types, infer_types

__all__ = [
    "NULL_MARKERS",
    "TIMESTAMP_FORMAT",
    "apply_types",
    "infer_types",
    "is_valid_timestamp_text",
    "null_markers_to_null",
    "parse_timestamp_lenient",
    "parse_timestamp_strict",
    "parse_timestamps",
    "zone_label",
]
