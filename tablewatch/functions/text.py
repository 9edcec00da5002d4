"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewatch.functions.numeric import round_to

# White space trimmed around replies: space, tab, line feed, carriage return,
# vertical tab and form feed.
_WS = r"[ \t\n\r\x0B\f]"


def fixed_decimals(x: Column, n: int) -> Column:
    """``x`` rounded half away from zero to ``n`` places, printed with exactly
    ``n`` decimals ('15.23'). The decimal cast prints exact digits."""
    return round_to(x, n).cast(f"decimal(38,{n})").cast("string")


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime (UTC wall clock),
    built from its text so that no time zone of the Python process or of
    the session can shift it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def iso_utc_text(ts: Column) -> Column:
    """A UTC wall-clock timestamp as ISO-8601 text with microseconds and
    a '+00:00' offset."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def clean_reply_text(text: Column) -> Column:
    """Trim white space; if the text then opens with a code fence, drop every
    line that starts with three backticks, join the rest with '\\n' and trim
    again."""
    trimmed = F.regexp_replace(text, f"^{_WS}+|{_WS}+$", "")
    lines = F.split(trimmed, r"\r\n|\n|\r", -1)
    kept = F.filter(lines, lambda line: ~line.startswith("```"))
    unfenced = F.regexp_replace(F.array_join(kept, "\n"), f"^{_WS}+|{_WS}+$", "")
    return F.when(trimmed.startswith("```"), unfenced).otherwise(trimmed)
