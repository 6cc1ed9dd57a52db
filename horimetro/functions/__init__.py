"""Column expressions: number parsing, rounding, periods and printed forms."""

from horimetro.functions.formatting import (
    format_count,
    format_hours3,
    format_ptbr,
    format_report_date,
    format_stamp,
    format_whole_percent,
    report_file_name,
    stamp_date,
)
from horimetro.functions.numbers import (
    NUMBER_PATTERN,
    coerce_number,
    parse_decimal_comma,
    parse_number,
    round1,
)
from horimetro.functions.periods import (
    VALID_PERIOD_PATTERN,
    WHITE_SPACE_CLASS,
    is_valid_period,
    period_key,
    period_order_key,
    strip_white_space,
)

__all__ = [
    "NUMBER_PATTERN",
    "VALID_PERIOD_PATTERN",
    "WHITE_SPACE_CLASS",
    "coerce_number",
    "format_count",
    "format_hours3",
    "format_ptbr",
    "format_report_date",
    "format_stamp",
    "format_whole_percent",
    "is_valid_period",
    "parse_decimal_comma",
    "parse_number",
    "period_key",
    "period_order_key",
    "report_file_name",
    "round1",
    "stamp_date",
    "strip_white_space",
]
