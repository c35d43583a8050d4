"""Scalar functions on columns, all JVM-side so they stay inside whole-stage codegen.

Three number rules read raw measure text; the jobs use each for different columns:

* ``plain_number``: a trimmed optional sign, digits and optional fraction, else null.
* ``censored_number``: removes ``<`` and ``>`` first, so ``>95`` reads as 95.
* ``digits_number``: keeps only digits and dots, so ``1,234`` is 1234 and ``n<10`` is 10.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DIGITS_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\r\f\x0b"  # the characters trimmed as white space


def strip_ws(c) -> Column:
    """Trim leading and trailing white space (tabs and line ends too, not only spaces)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def plain_number(c) -> Column:
    """Plain rule: after trimming, ``[+-]digits[.digits]`` as double, anything else null."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.cast("double"))


def censored_number(c) -> Column:
    """Censored rule: delete ``<`` and ``>``, trim, then the plain rule (``<5`` is 5)."""
    return plain_number(F.regexp_replace(_col(c), "[<>]", ""))


def digits_number(c) -> Column:
    """Digits rule: keep only 0-9 and '.', read as double; empty or malformed is null.

    Only digits and dots survive the replacement, so ``try_cast`` accepts exactly the
    well-formed numbers (``12``, ``1.5``, ``.5``, ``5.``) and gives null for '', '.' or
    '1.2.3'; no second pattern match is needed.
    """
    return F.regexp_replace(_col(c), "[^0-9.]", "").try_cast("double")


def normalize_key(c) -> Column:
    """Join key for names: lower-cased only, no trimming, so nulls stay null."""
    return F.lower(_col(c))


def year_from_name(c) -> Column:
    """The first run of four digits in a file name, as int; null when there is none."""
    y = F.regexp_extract(_col(c), "[0-9]{4}", 0)
    return F.when(y != "", y.cast("int"))


def season_label(year, sep: str = "-") -> Column:
    """School season starting in ``year``: 2021 gives ``2021-22``, 1999 gives ``1999-00``."""
    y = _col(year)
    return F.format_string(f"%d{sep}%02d", y, F.pmod(y + 1, F.lit(100)))


def apply_aliases(c, aliases_map: Column) -> Column:
    """Whole-value replacement through a map column; values without an alias pass through."""
    return F.coalesce(F.try_element_at(aliases_map, _col(c)), _col(c))


def area_classes(area_type) -> Column:
    """Array of the area classes a reporting-area type belongs to (possibly both or none).

    'Counties' when the type contains County or county; 'Cities' when it contains
    Municipality, municipality, City or city.
    """
    t = _col(area_type)
    is_county = t.contains("County") | t.contains("county")
    is_city = (
        t.contains("Municipality")
        | t.contains("municipality")
        | t.contains("City")
        | t.contains("city")
    )
    return F.array_compact(
        F.array(
            F.when(is_county, F.lit("Counties")),
            F.when(is_city, F.lit("Cities")),
        )
    )


def entity_label(code, name) -> Column:
    """``code — name`` for display; just the code when the name is null or blank."""
    n = _col(name)
    return F.when(
        n.isNull() | (strip_ws(n) == ""), _col(code)
    ).otherwise(F.concat(_col(code), F.lit(" — "), n))


def pair_label(x, y) -> Column:
    """``x vs y``."""
    return F.concat(_col(x), F.lit(" vs "), _col(y))


def residual(actual, predicted) -> Column:
    """Actual minus predicted."""
    return _col(actual) - _col(predicted)


def sign_class(c) -> Column:
    """'negative' below zero, 'non-negative' otherwise, null for null."""
    v = _col(c)
    return F.when(v < 0, F.lit("negative")).when(v >= 0, F.lit("non-negative"))
