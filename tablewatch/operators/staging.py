"""Staging: typed, renamed and filtered trips.

``cast_and_rename`` gives the cast-but-unfiltered trips (``trips_cast``);
``stage_trips`` adds the not-null and sanity filters (``stg_trips``). All of
it is one narrow projection and filter, fused into the Parquet scan's
code-generated stage; the filters on non-cast columns reach the scan as
pushed filters.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from tablewatch import presets
from tablewatch.functions import round_to_int, wall_clock


def _cast(df: DataFrame, source: str, target_type: str) -> Column:
    c = F.col(source)
    source_type = df.schema[source].dataType
    if target_type == "int" and isinstance(source_type, FractionalType):
        return round_to_int(c)
    return c.cast(target_type)


def cast_and_rename(
    raw: DataFrame,
    now: dt.datetime,
    columns: list[tuple[str, str, str]] = presets.STAGED_COLUMNS,
    stamp_column: str = presets.LOAD_STAMP_COLUMN,
) -> DataFrame:
    """One output row per raw row: strict casts, new names, a load stamp.

    Floating values cast to integers are rounded half to even first; a value
    that cannot be cast (NaN, overflow) fails the job rather than becoming
    null.
    """
    exprs = [_cast(raw, source, t).alias(name) for name, source, t in columns]
    exprs.append(wall_clock(now).alias(stamp_column))
    return raw.select(*exprs)


def require_not_null(df: DataFrame, columns: list[str] = presets.REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows where every listed column is non-null. NaN is present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def sanity_filter(
    df: DataFrame,
    positive: str = presets.FARE_COLUMN,
    start: str = presets.PICKUP_COLUMN,
    end: str = presets.DROPOFF_COLUMN,
) -> DataFrame:
    """Keep rows with ``positive > 0`` and ``end > start``, both strict; a
    null comparison drops the row."""
    return df.filter((F.col(positive) > F.lit(0.0)) & (F.col(end) > F.col(start)))


def stage_trips(raw: DataFrame, now: dt.datetime) -> DataFrame:
    """The staged trip model: cast, stamped, restricted to valid trips.

    No deduplication: repeated and re-delivered records stay.
    """
    return raw.transform(lambda d: cast_and_rename(d, now)).transform(require_not_null).transform(sanity_filter)


def _not_castable(df: DataFrame, columns: list[tuple[str, str, str]]) -> Column:
    """Whether a value that staging casts to an int is none once rounded. NaN
    is greater than any number."""
    out = F.lit(False)
    for _, source, target in columns:
        if target == "int":
            whole = F.rint(source) if isinstance(df.schema[source].dataType, FractionalType) else F.col(source).cast("long")
            out = out | F.coalesce((whole > F.lit(2**31 - 1)) | (whole < F.lit(-(2**31))), F.lit(False))
    return out


def with_reasons(raw: DataFrame, columns: list[tuple[str, str, str]] = presets.STAGED_COLUMNS, name: str = "reasons") -> DataFrame:
    """Every raw row with all the reasons why staging can't take it, an empty
    list if there are none. No value stops the job."""
    source = {staged: F.col(c) for staged, c, _ in columns}
    missing = [F.when(source[c].isNull(), reason) for c, reason in zip(presets.REQUIRED_COLUMNS, presets.MISSING_REASONS)]
    reasons = [
        *missing,
        F.when(source[presets.FARE_COLUMN] <= 0.0, "fare_not_positive"),
        F.when(source[presets.DROPOFF_COLUMN] <= source[presets.PICKUP_COLUMN], "dropoff_not_after_pickup"),
        F.when(_not_castable(raw, columns), "not_castable"),
    ]
    return raw.withColumn(name, F.array_compact(F.array(*reasons)))


def _bucket(seed: str, tag: str, key: Column) -> Column:
    """Repeatable uniform value in [0, 1): the first 8 hex digits of
    md5('<seed>:<tag>:<key>') over 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def inject_faults(
    cast: DataFrame,
    seed: str = "drill",
    key: str = "trip_id",
    null_column: str = presets.FARE_COLUMN,
    null_share: float = 0.15,
    spike_column: str = presets.DISTANCE_COLUMN,
    spike_value: float = 9999.0,
    spike_share: float = 0.05,
    bad_column: str = presets.VENDOR_COLUMN,
    bad_value: int = 3,
    order: list[str] = presets.TRIP_KEY,
) -> DataFrame:
    """Corrupt a table repeatably to exercise its checks.

    Nulls out ``null_share`` of ``null_column`` and sets ``spike_share`` of
    ``spike_column`` to ``spike_value``, choosing rows by a keyed hash rather
    than ``rand`` so reruns corrupt the same rows; then adds one copy of the
    first row in ``order`` with key -1 and an unaccepted ``bad_column``.
    The copy is found with a global top-1, which Spark runs as a per-partition
    partial top-1 and one small final merge.
    """
    k = F.col(key)
    out = cast.withColumns(
        {
            null_column: F.when(_bucket(seed, "fare", k) < null_share, F.lit(None).cast(cast.schema[null_column].dataType)).otherwise(F.col(null_column)),
            spike_column: F.when(_bucket(seed, "distance", k) < spike_share, F.lit(spike_value).cast(cast.schema[spike_column].dataType)).otherwise(F.col(spike_column)),
        }
    )
    first = (
        cast.orderBy(*[F.col(c).asc_nulls_last() for c in order])
        .limit(1)
        .withColumns({key: F.lit(-1).cast(cast.schema[key].dataType), bad_column: F.lit(bad_value).cast(cast.schema[bad_column].dataType)})
    )
    return out.unionByName(first)


def md5_bucket_text(seed: str, tag: str, key) -> float:
    """Driver-side twin of the row bucket, for tests and for explaining a run."""
    digest = hashlib.md5(f"{seed}:{tag}:{key}".encode()).hexdigest()
    return int(digest[:8], 16) / 2**32
