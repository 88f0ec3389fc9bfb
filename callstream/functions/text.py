"""Column functions for phone numbers, time text and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a formatted phone number carries around its digits: space, ( ) and -.
PHONE_FORMAT_CHARS = " ()-"

# Smallest and largest epoch milliseconds whose UTC year is within 1..9999.
MIN_RENDERABLE_MS = -62135596800000
MAX_RENDERABLE_MS = 253402300799999

# Patterns end in \z: $ would also match before a final line break.
# Time text with a date, a space or T, a time and an optional 1-3 digit fraction.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,3})?\z"
# The same with a space only and a required fraction, as agent status events write it.
STATUS_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}\z"
# Whole-second time text as the serving table writes it.
SECOND_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_phones(text: Column | str) -> Column:
    """Remove every space, '(', ')' and '-'; all other characters stay."""
    return F.translate(_col(text), PHONE_FORMAT_CHARS, "")


def epoch_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp; an instant outside years 1 to 9999 gives null."""
    m = _col(ms)
    return F.when(m.between(MIN_RENDERABLE_MS, MAX_RENDERABLE_MS), F.timestamp_millis(m))


def format_epoch_ms(ms: Column | str) -> Column:
    """Epoch milliseconds as UTC text ``yyyy-MM-dd HH:mm:ss.f``.

    The fraction is the milliseconds with trailing zeros removed but one digit
    kept (0 -> .0, 120 -> .12, 123 -> .123). Null, or an instant outside years
    1 to 9999, gives null. Needs a UTC session.
    """
    m = _col(ms)
    text = F.date_format(F.timestamp_millis(m), "yyyy-MM-dd HH:mm:ss.SSS")
    trimmed = F.regexp_replace(text, "0{1,2}$", "")
    return F.when(m.between(MIN_RENDERABLE_MS, MAX_RENDERABLE_MS), trimmed)


def parse_time_text(text: Column | str, pattern: str = TIME_TEXT_PATTERN) -> Column:
    """Parse UTC time text that matches ``pattern`` (date, time, optional 1-3 digit fraction)."""
    t = _col(text)
    spaced = F.regexp_replace(t, "T", " ")
    return F.when(t.rlike(pattern), F.try_to_timestamp(spaced, F.lit("yyyy-MM-dd HH:mm:ss[.SSS]")))


def parse_second_time(text: Column | str) -> Column:
    """Parse UTC ``yyyy-MM-dd HH:mm:ss`` text exactly; anything else gives null."""
    t = _col(text)
    return F.when(t.rlike(SECOND_TIME_PATTERN), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))


def format_second_time(ts: Column | str) -> Column:
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


# A finite decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decimal_number(text: Column | str) -> Column:
    """Text of a finite decimal number as a double; other text gives null."""
    t = _col(text)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
