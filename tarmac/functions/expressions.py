"""Column expressions shared by the summaries and the analyses.

Everything here builds a Catalyst expression from built-in functions, so it
runs inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F

from tarmac import schema


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delayed(arr_delay: Column | str = "arr_delay",
               threshold: float = schema.DELAY_THRESHOLD_MIN) -> Column:
    """1 when the arrival delay reaches the threshold, 0 below, NULL when unknown.

    Spark orders NaN above every number, so a NaN delay counts as delayed.
    """
    return (col_(arr_delay) >= F.lit(threshold)).cast("long")


def finite_or_zero(c: Column | str) -> Column:
    """The value itself, 0 for NaN and infinities, NULL for NULL.

    Spark orders NaN above every number, so one comparison finds all three.
    """
    return F.when(F.abs(col_(c)) >= F.lit(float("inf")), F.lit(0.0)).otherwise(col_(c))


def distance_band(distance: Column | str = "distance") -> Column:
    """Short below 500 miles, medium below 1500, long otherwise (NULL included)."""
    d = col_(distance)
    return (F.when(d < 500, F.lit(schema.SHORT_BAND))
            .when(d < 1500, F.lit(schema.MEDIUM_BAND))
            .otherwise(F.lit(schema.LONG_BAND)))


def lookup(c: Column | str, mapping: Mapping) -> Column:
    """Label a code from a fixed mapping; unknown or NULL codes give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col_(c))


def carrier_label(code: Column | str = "op_carrier") -> Column:
    """"{code} - {name}", or "{code} - other carrier" for codes not in the list."""
    c = col_(code)
    name = F.coalesce(lookup(c, schema.CARRIER_NAMES), F.lit(schema.OTHER_CARRIER))
    return F.concat(c, F.lit(" - "), name)


def is_known_carrier(code: Column | str = "op_carrier") -> Column:
    return col_(code).isin(list(schema.CARRIER_NAMES))


def month_name(month: Column | str = "month") -> Column:
    return lookup(month, schema.MONTH_NAMES)


def weekday_name(dow: Column | str = "day_of_week") -> Column:
    return lookup(dow, schema.WEEKDAY_NAMES)


def weekday_rank(dow: Column | str = "day_of_week") -> Column:
    """Monday 1 ... Sunday 7, from Spark's 1 = Sunday numbering."""
    return (F.pmod(col_(dow) + 5, F.lit(7)) + 1).cast("int")


def cancellation_cause(code: Column | str = "cancellation_code") -> Column:
    return lookup(code, schema.CANCELLATION_CAUSES)


def ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """scale * num / den in doubles; NULL when the denominator is 0 or NULL."""
    q = F.try_divide(col_(num).cast("double"), col_(den).cast("double"))
    return q if scale == 1.0 else F.lit(float(scale)) * q


def floor_at_zero(x: Column | str) -> Column:
    """Negative values become 0.0; NULL and NaN pass through unchanged."""
    v = col_(x)
    return F.when(v < 0, F.lit(0.0)).otherwise(v)


def risk_score(p_delayed: Column | str, p_cancelled: Column | str,
               avg_arr_delay: Column | str, w_delay: float = 1.0,
               w_cancel: float = 2.0, w_avg: float = 0.5) -> Column:
    """Weighted risk of a carrier on a route; lower is better."""
    return (F.lit(float(w_delay)) * col_(p_delayed)
            + F.lit(float(w_cancel)) * col_(p_cancelled)
            + F.lit(float(w_avg)) * floor_at_zero(avg_arr_delay) / F.lit(30.0))


def route_label(origin: Column | str = "origin", dest: Column | str = "dest") -> Column:
    return F.concat(col_(origin), F.lit(" -> "), col_(dest))


def round_display(x: Column | str, digits: int) -> Column:
    """rint(x * 10^d) / 10^d in doubles (ties to even); -0.0 becomes 0.0."""
    p = float(10 ** digits)
    return F.rint(col_(x) * F.lit(p)) / F.lit(p) + F.lit(0.0)


def fixed_text(x: Column | str, digits: int) -> Column:
    """Decimal text of a double with ``digits`` places, like Python's ``f"{x:.{d}f}"``.

    Rounding is decided on the exact binary value of x, ties to even, so 0.25
    gives "0.2" and 0.35 (stored just below 0.35) gives "0.3".  Only the part
    after the point is scaled: its product with 10^d is split into a rounded
    value and an exact error (Dekker's two-product), which tells on which side
    of a half the exact value lies.  NULL and NaN give "nan"; negative values
    keep their sign, even at zero.  From 2^63 up a double has no fraction left,
    and Java writes its shortest digits followed by zeros.
    """
    v = col_(x)
    p = 10 ** digits
    scale = F.lit(float(p))
    size = F.abs(v)
    whole = F.floor(size).cast("long")
    part = size - whole.cast("double")
    y = part * scale
    split = F.lit(134217729.0) * part
    hi = split - (split - part)
    err = (hi * scale - y) + (part - hi) * scale
    base = F.floor(y).cast("long")
    d = y - (base.cast("double") + F.lit(0.5))
    odd = F.pmod(base if digits else whole, F.lit(2)) == 1
    up = (d > 0) | ((d == 0) & (err > 0)) | ((d == 0) & (err == 0) & odd)
    units = base + F.when(up, 1).otherwise(0)
    body = (whole + F.when(units == p, 1).otherwise(0)).cast("string")
    if digits:
        body = F.concat(body, F.lit("."), F.lpad(F.pmod(units, F.lit(p)).cast("string"), digits, "0"))
    else:
        body = (whole + units).cast("string")
    sign = F.when(v.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return (F.when(v.isNull() | F.isnan(v), F.lit("nan"))
            .when(v == F.lit(float("inf")), F.lit("inf"))
            .when(v == F.lit(float("-inf")), F.lit("-inf"))
            .when(size >= F.lit(float(2 ** 63)), F.format_string(f"%.{digits}f", v))
            .otherwise(F.concat(sign, body)))


def file_year(path: Column | str) -> Column:
    """Year from a landing file path ending in "{yyyy}.csv"; NULL for other names."""
    y = F.regexp_extract(col_(path), schema.YEAR_FILE_PATTERN, 1)
    return F.when(y != "", y.cast("int"))
