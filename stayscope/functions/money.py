"""Money text such as ``$1,200.00`` parsed into ``decimal(12,2)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,2)"

# After trimming, one optional leading '$', then digits with thousands commas
# and an optional fraction.
_PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _digits(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(_trimmed(text), r"^\$", ""), ",", "")


def parse_money(text: Column | str) -> Column:
    """Amount of a money text, or NULL when it is not a plain decimal.

    White space around the text is removed, then one leading ``$`` and every
    thousands comma; what remains must be digits with an optional fraction.
    """
    text = F.col(text) if isinstance(text, str) else text
    digits = _digits(text)
    return F.when(digits.rlike(_PLAIN_DECIMAL), digits.try_cast(MONEY_TYPE))


def money_status(text: Column | str) -> Column:
    """Why a money text is usable or not: missing, not_available, unparseable or ok."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = _trimmed(text)
    return (F.when(text.isNull() | (trimmed == ""), F.lit("missing"))
            .when(trimmed == "N/A", F.lit("not_available"))
            .when(parse_money(text).isNull(), F.lit("unparseable"))
            .otherwise(F.lit("ok")))


def money_sql(expr: str) -> str:
    """DuckDB text of :func:`parse_money`, for reference queries in tests."""
    digits = (f"replace(regexp_replace(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'),"
              f" '^\\$', ''), ',', '')")
    return (f"(CASE WHEN regexp_full_match({digits}, '[0-9]+(\\.[0-9]+)?')"
            f" THEN TRY_CAST({digits} AS DECIMAL(12,2)) END)")
