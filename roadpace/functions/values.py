"""Lenient parsing of string columns, and guards against NaN and infinite values.

These helpers take column names and build SQL expressions. They are applied to a dozen columns at a
time, and a SQL string takes one JVM call, whereas the Column API needs several per operator.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A string limited to these characters can only cast as a decimal number. Without this check, the cast
# would also accept "NaN", "inf", "1d", hexadecimal floats and surrounding control characters.
_DECIMAL_CHARS_PATTERN = r"^[-+.0-9eE ]++\z"


def is_present(*columns: str) -> Column:
    """Return whether all the string columns are non-null and non-empty. The result is never null."""
    return expr(
        " AND ".join(f"`{name}` IS NOT NULL AND `{name}` != ''" for name in columns)
    )


def null_if_empty(text: str) -> Column:
    return expr(f"CASE WHEN `{text}` != '' THEN `{text}` END")


def parse_number(text: str) -> Column:
    """Parse a string column as a finite double, or null. Allows a sign, an exponent and surrounding spaces."""
    cast_sql = f"CASE WHEN `{text}` RLIKE r'{_DECIMAL_CHARS_PATTERN}' THEN try_cast(`{text}` AS DOUBLE) END"
    return expr(f"nullif(nullif({cast_sql}, double('inf')), double('-inf'))")


def is_finite(*columns: str) -> Column:
    """Return whether all the numeric columns are finite (not null, NaN or infinite). The result is never null."""
    return expr(" AND ".join(map(_is_finite_sql, columns)))


def any_finite(*columns: str) -> Column:
    return expr(" OR ".join(map(_is_finite_sql, columns)))


def finite_or_null(number: str) -> Column:
    return expr(f"CASE WHEN {_is_finite_sql(number)} THEN `{number}` END")


def _is_finite_sql(number: str) -> str:
    """Build a SQL finiteness check. Spark orders NaN above infinity, so the range check also excludes NaN."""
    return f"(`{number}` IS NOT NULL AND `{number}` > double('-inf') AND `{number}` < double('inf'))"
