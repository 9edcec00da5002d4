"""Column-level helpers shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so no row leaves the JVM.
"""

from tablewatch.functions.numeric import (
    is_floating,
    is_missing,
    round_to,
    round_to_int,
    shortest_double_text,
)
from tablewatch.functions.text import clean_reply_text, fixed_decimals, iso_utc_text, wall_clock
from tablewatch.functions.json import is_json_object, json_options, row_json, utc_from_iso

__all__ = [
    "clean_reply_text",
    "fixed_decimals",
    "is_floating",
    "is_json_object",
    "is_missing",
    "iso_utc_text",
    "json_options",
    "round_to",
    "round_to_int",
    "row_json",
    "shortest_double_text",
    "utc_from_iso",
    "wall_clock",
]
