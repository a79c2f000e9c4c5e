"""Text, code and date rules for raw booking segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, unlike $, does not match before a final line break.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SEQUENCE_NUMBER = r"^[0-9]{1,9}\z"
AIRPORT_CODE = r"^[A-Z]{3}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text) -> Column:
    """A real calendar date written exactly yyyy-MM-dd, else NULL."""
    s = _col(text)
    return F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def any_date(text) -> Column:
    """yyyy-MM-dd, else dd/MM/yyyy, else yyyyMMdd; the first real date wins."""
    s = _col(text)
    return F.coalesce(
        iso_date(s),
        F.when(s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(s, "dd/MM/yyyy")),
        F.when(s.rlike(r"^[0-9]{8}\z"), F.try_to_date(s, "yyyyMMdd")),
    )


def sequence_number(text) -> Column:
    """The value of a segment number of 1-9 ASCII digits, else NULL ('01' is 1)."""
    s = _col(text)
    return F.when(s.rlike(SEQUENCE_NUMBER), s.cast("int"))


def strip_space(text) -> Column:
    """The text without leading and trailing white space."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def clean_code(text) -> Column:
    """Trimmed, upper-cased code; an empty result becomes NULL."""
    t = F.upper(strip_space(text))
    return F.when(F.length(t) > 0, t)


def is_airport_code(text) -> Column:
    """Exactly three upper-case ASCII letters (NULL counts as false)."""
    return F.coalesce(_col(text).rlike(AIRPORT_CODE), F.lit(False))


def blank(text) -> Column:
    """NULL or only white space."""
    s = _col(text)
    return s.isNull() | (F.length(F.regexp_replace(s, r"\s", "")) == 0)


def itinerary(origin, carrier, destination) -> Column:
    """``origin-carrier-destination``, NULL if any part is NULL."""
    return F.concat(_col(origin), F.lit("-"), _col(carrier), F.lit("-"), _col(destination))
