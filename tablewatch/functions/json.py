"""JSON helpers: serialising rows, the strict object test and ISO time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_options() -> dict[str, str]:
    """``to_json`` options: keep null fields (a null is often the evidence of
    a failure) and print timestamps with microseconds so they round-trip."""
    return {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }


def row_json(*columns: str | Column) -> Column:
    """One JSON object of the given columns, nulls kept."""
    return F.to_json(F.struct(*columns), json_options())


def is_json_object(text: Column, allow_nan: bool = False) -> Column:
    """True when ``text`` is exactly one JSON object: double-quoted strict
    JSON, no duplicate keys, nothing but white space after it. Null is false,
    and so is what Spark can't hold: over 1,000 levels or digits.

    Spark's parsers stop at the end of the first value and ignore the rest. So
    the text is parsed as the first item of an array whose second is the
    text's own hash, which the text can't contain: the hash is only found
    there if the text was read to its end as one value. ``allow_nan`` admits
    the bare ``NaN`` and ``Infinity`` literals that some writers emit.
    """
    end = F.sha2(text, 256)
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": str(allow_nan).lower()}
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')), "array<variant>", options)
    whole = (F.size(items) == 2) & (F.try_variant_get(items[1], "$", "string") == end)
    return F.coalesce(whole & F.schema_of_variant(items[0]).startswith("OBJECT"), F.lit(False))


def utc_from_iso(text: Column) -> Column:
    """ISO-8601 text to a UTC wall-clock ``timestamp_ntz``, independent of the
    session time zone. An offset ('+01:00', '-0500', 'Z') is applied; text
    without one is taken as UTC; anything unparseable gives null."""
    stripped = F.trim(text)
    offset = F.regexp_extract(stripped, r"(Z|[+-]\d{2}:?\d{2})$", 1)
    local_text = F.when(
        F.length(offset) > 0,
        F.substring(stripped, F.lit(1), F.length(stripped) - F.length(offset)),
    ).otherwise(stripped)
    wall = F.try_to_timestamp(
        F.regexp_replace(local_text, " ", "T"), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    ).cast("timestamp_ntz")
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(offset, r"[^0-9]", "")
    hours = F.when(offset == "Z", F.lit(0)).otherwise(F.substring(digits, 1, 2).cast("int"))
    minutes = F.when(offset == "Z", F.lit(0)).otherwise(F.substring(digits, 3, 2).cast("int"))
    shift = F.make_dt_interval(F.lit(0), sign * hours, sign * minutes, F.lit(0))
    return F.when(F.length(offset) > 0, wall - shift).otherwise(wall)
