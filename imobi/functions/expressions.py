"""Scalar column expressions: labels, bands and rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from imobi import schema as S

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_label(city: ColumnOrName = "city",
                   district: ColumnOrName = "district",
                   sep: str = ", ") -> Column:
    """City and district joined by ``sep``, skipping nulls.

    District names repeat across cities, so the pair is the location.  A null
    city gives the district alone, a null district the city alone and two
    nulls the empty string; the label is never null.  Text is kept as stored.
    """
    return F.concat_ws(sep, _col(city), _col(district))


def round_half_even(c: ColumnOrName, scale: int = 2) -> Column:
    """Rounds to ``scale`` decimals with ties going to the even digit.

    Spark's ``bround`` rounds the decimal form of a double, so 2.675 gives
    2.68 and 2.665 gives 2.66.
    """
    return F.bround(_col(c), scale)


def cast_double(c: ColumnOrName) -> Column:
    """Widens a numeric column to double."""
    return _col(c).cast("double")


def band_by_upper_bounds(c: ColumnOrName,
                         bounds: Sequence[tuple[float, str]],
                         default: str) -> Column:
    """Label of the first inclusive upper bound the value fits under.

    Values above every bound, and nulls, take ``default``.
    """
    col = _col(c)
    bounds = list(bounds)
    if not bounds:
        return F.lit(default)
    expr = F.when(col <= bounds[0][0], F.lit(bounds[0][1]))
    for bound, label in bounds[1:]:
        expr = expr.when(col <= bound, F.lit(label))
    return expr.otherwise(F.lit(default))


def bedroom_band(bedrooms: ColumnOrName = "bedrooms") -> Column:
    """'1-2' up to two bedrooms (zero included), '3-4' for three or four,
    '4+' for five or more and for an unknown count."""
    return band_by_upper_bounds(bedrooms, S.BEDROOM_BANDS, S.BEDROOM_BAND_OTHER)


def center_zone(distance: ColumnOrName = "distance_km",
                km: float = S.CENTER_KM) -> Column:
    """'near' strictly under ``km``, 'far' strictly over it, else null.

    A listing exactly at the threshold or without a distance is in neither
    zone, so this deliberately has no ``otherwise`` branch.
    """
    d = _col(distance)
    return F.when(d < km, F.lit(S.NEAR)).when(d > km, F.lit(S.FAR))


def price_band(price: ColumnOrName = "price",
               low: float = S.MID_PRICE_LOW,
               high: float = S.MID_PRICE_HIGH) -> Column:
    """'below' under ``low``, 'within' from ``low`` to ``high`` inclusive,
    'above' over ``high``; null for a null price."""
    p = _col(price)
    return (F.when(p < low, F.lit(S.BELOW))
            .when(p <= high, F.lit(S.WITHIN))
            .when(p > high, F.lit(S.ABOVE)))


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone.

    The date is computed from the instant (microseconds since the epoch), so
    it does not depend on ``spark.sql.session.timeZone``.
    """
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: ColumnOrName) -> Column:
    """UTC calendar year of a timestamp."""
    return F.year(utc_date(ts))


def utc_month_label(ts: ColumnOrName) -> Column:
    """UTC year and month of a timestamp as 'YYYY-MM'."""
    d = utc_date(ts)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def utc_week_start(ts: ColumnOrName) -> Column:
    """Monday of the UTC calendar week of a timestamp (weeks run Monday to
    Sunday).  ``dayofweek`` counts Sunday as 1, so Monday is 0 days back and
    Sunday 6."""
    d = utc_date(ts)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
