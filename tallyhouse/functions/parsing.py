"""Strict parsers for string columns in the exports. They return null for invalid input and never raise."""

from dataclasses import dataclass

INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
DAY_FIRST_DATE_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4}\z"

# Zero or underflowing values that Spark's cast rejects (0e40), or hangs or fails on (1e-999999999).
ZERO_OR_UNDERFLOW_PATTERN = r"^[ +-]*[0.]+[eE]|[eE]-0*[1-9]\d{4}"


@dataclass(frozen=True)
class NumberFormat:
    """Parser for numbers with an optional sign and surrounding spaces.

    ``fractional`` allows a decimal point and an exponent; excess decimal places round half away from zero.
    """

    sql_type: str
    fractional: bool = False

    def read(self, text: str) -> str:
        """Validate with a regex, then cast. A cast alone would accept tabs, line breaks and non-Latin digits."""
        pattern, cast_input = INTEGER_PATTERN, text
        if self.fractional:
            is_zero_or_underflow = f"(contains({text}, 'e') OR contains({text}, 'E')) AND {text} RLIKE r'{ZERO_OR_UNDERFLOW_PATTERN}'"
            pattern = DECIMAL_PATTERN
            cast_input = f"IF({is_zero_or_underflow}, '0', {text})"
        return f"try_cast(CASE WHEN {text} RLIKE r'{pattern}' THEN {cast_input} END AS {self.sql_type})"


@dataclass(frozen=True)
class DateFormat:
    """Parser for valid dates formatted exactly as yyyy-MM-dd. ``day_first_too`` also allows dd/MM/yyyy."""

    day_first_too: bool = False

    def read(self, text: str) -> str:
        """Validate with a regex, then cast. This is several times faster than parsing with a date pattern."""
        branches = f"WHEN {text} RLIKE r'{ISO_DATE_PATTERN}' THEN {text}"
        if self.day_first_too:
            iso_date = f"concat(substr({text}, 7), '-', substr({text}, 4, 2), '-', substr({text}, 1, 2))"
            branches += (
                f" WHEN {text} RLIKE r'{DAY_FIRST_DATE_PATTERN}' THEN {iso_date}"
            )
        return f"try_cast(CASE {branches} END AS DATE)"


INTEGER = NumberFormat("INT")
LONG_ID = NumberFormat("DECIMAL(38,0)")
MONEY = NumberFormat("DECIMAL(18,2)", fractional=True)
PERCENT = NumberFormat("DECIMAL(5,2)", fractional=True)
ISO_DATE = DateFormat()
MIXED_DATE = DateFormat(day_first_too=True)
