"""Typed views of raw text values and times.

Measurements arrive as free text. A value counts as a number only when the
whole text is an ASCII decimal numeral (optional sign, optional point,
optional exponent); Spark's own cast is more lenient (it trims spaces and
accepts non-ASCII digits), so the pattern check comes first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type used for every cleaned measurement.
DECIMAL = "decimal(38,9)"

# Whole-text ASCII numeral: sign, digits with an optional point, exponent.
# `\z` is the very end; `$` would also match before a last line end.
NUMERAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Record ids that sort as numbers: plain decimal numerals without exponent.
NUMERIC_ID_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Text form of a timestamp in exports and in the record store.
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"



def epoch() -> Column:
    """1970-01-01 00:00:00 as timestamp_ntz (built per use: a Column needs a
    running session)."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeral(text: Column | str) -> Column:
    """True when the whole text is an ASCII decimal numeral; NULL stays NULL."""
    return _col(text).rlike(NUMERAL_PATTERN)


def parse_number(text: Column | str) -> Column:
    """Text to decimal(38,9); NULL for anything that is not a numeral."""
    t = _col(text)
    return F.when(is_numeral(t), t.try_cast(DECIMAL))


def fio2_fraction(value: Column | str) -> Column:
    """Inspired oxygen as a fraction: percent in [21, 100] is divided by 100,
    a fraction in [0.21, 1] is kept, anything else is NULL."""
    v = _col(value)
    return (
        F.when(v.between(F.lit(21).cast(DECIMAL), F.lit(100).cast(DECIMAL)), (v / F.lit(100)).cast(DECIMAL))
        .when(v.between(F.lit("0.21").cast(DECIMAL), F.lit(1).cast(DECIMAL)), v)
    )


def to_second(ts: Column | str) -> Column:
    """Cut a timestamp_ntz to whole seconds (fraction dropped, no time zone)."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Signed microseconds from start to end of two timestamp_ntz columns."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def seconds_text(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text of a timestamp_ntz."""
    return F.date_format(_col(ts), SECONDS_FORMAT)


def parse_seconds_text(text: Column | str) -> Column:
    """Strict 'YYYY-MM-DD HH:MM:SS' text to timestamp_ntz, NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(SECONDS_PATTERN), t.try_cast("timestamp_ntz"))


def _strip_zeros(text: Column) -> Column:
    no_trailing = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(no_trailing, r"\.$", "")


def plain_decimal_text(value: Column | str) -> Column:
    """Decimal to plain notation without trailing zeros or a trailing point."""
    return _strip_zeros(_col(value).cast(DECIMAL).cast("string"))


def rounded_double_text(value: Column | str, places: int = 6) -> Column:
    """Double rounded half away from zero to `places`, in plain notation."""
    v = _col(value).cast("decimal(38,12)")
    return _strip_zeros(F.round(v, places).cast("string"))


def numeric_id_key(record_id: Column | str) -> list[Column]:
    """Sort keys that order ids as numbers: non-numeric ids first by text,
    then numeric ids by value, equal values by text."""
    rid = _col(record_id)
    numeric = rid.rlike(NUMERIC_ID_PATTERN)
    return [
        F.when(numeric, F.lit(1)).otherwise(F.lit(0)),
        F.when(numeric, rid.try_cast("decimal(38,9)")),
        rid,
    ]
