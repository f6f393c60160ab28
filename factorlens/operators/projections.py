"""Small projections and filters shared by the jobs: the panel projection, padding of
absent factor columns, null filters, date bounds, magnitude ordering
and date/time coercion.  Each is one ``select`` or ``where``, so it fuses into the
surrounding code-generated stage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from .. import catalog
from ..functions import finite


def pad_missing_columns(df: DataFrame, columns: Sequence[str] = catalog.FACTOR_COLUMNS) -> DataFrame:
    """Add every listed column the frame lacks as an all-null double."""
    missing = [c for c in columns if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast("double") for c in missing}) if missing else df


def factor_projection(df: DataFrame) -> DataFrame:
    """``date``, ``symbol``, ``adj_close`` and the 36 factor columns in catalog order,
    absent factors padded with nulls."""
    return pad_missing_columns(df).select("date", "symbol", "adj_close", *catalog.FACTOR_COLUMNS)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(subset=list(columns))


def date_range_filter(df: DataFrame, start: dt.date | str | Column | None = None,
                      end: dt.date | str | Column | None = None, col: str = "date") -> DataFrame:
    """Rows whose ``col`` lies within the inclusive bounds; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= (start if isinstance(start, Column) else F.lit(start).cast("date")))
    if end is not None:
        cond = cond & (F.col(col) <= (end if isinstance(end, Column) else F.lit(end).cast("date")))
    return df.where(cond)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of the listed columns."""
    return df.select(*columns).distinct()


def rank_by_magnitude(df: DataFrame, col: str, *ties: str) -> DataFrame:
    """Sort by the absolute value of ``col``, largest first, nulls last, then by ``ties``."""
    return df.orderBy(F.abs(col).desc_nulls_last(), *ties)


def coerce_dates(df: DataFrame) -> DataFrame:
    """Text of the form YYYY-MM-DD to dates and epoch seconds to timestamps, for columns named
    like the stored tables' date and time columns; other columns pass through.

    Text that is no real date in that form and seconds that are not finite become null.
    Seconds are rounded to the microsecond.
    """
    out = []
    for field in df.schema.fields:
        name, kind = field.name, field.dataType
        if name in ("date", "retrieved_sys_date", "collected_date", "filing_date") and not isinstance(kind, DateType):
            iso = F.when(F.col(name).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col(name))
            out.append(iso.try_cast("date").alias(name))
        elif name in ("retrieved_date", "retrieved_at") and not isinstance(kind, TimestampType):
            numeric = kind.typeName() in ("double", "long", "integer", "float", "decimal")
            micros = F.round(F.col(name).cast("double") * 1_000_000)
            value = F.timestamp_micros(finite(micros).try_cast("long")) if numeric else F.to_timestamp(F.col(name))
            out.append(value.alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
