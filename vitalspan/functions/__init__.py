"""Column expressions shared by the operators (JVM-side, codegen friendly)."""

from vitalspan.functions.values import (
    DECIMAL,
    epoch,
    fio2_fraction,
    is_numeral,
    micros_between,
    numeric_id_key,
    parse_number,
    plain_decimal_text,
    rounded_double_text,
    seconds_text,
    to_second,
)

__all__ = [
    "DECIMAL",
    "epoch",
    "fio2_fraction",
    "is_numeral",
    "micros_between",
    "numeric_id_key",
    "parse_number",
    "plain_decimal_text",
    "rounded_double_text",
    "seconds_text",
    "to_second",
]
