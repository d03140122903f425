"""Column expressions shared by the jobs. All are built-in Spark SQL functions, so they stay
inside whole-stage code generation; none of them is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that staging loads read as a missing value (besides the empty string).
NULL_TOKENS = ["NA", "N/A", "NULL", "None", "nan"]

# Regular expressions of the number shapes the loaders accept.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
LENIENT_NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
BOOLEAN_TEXT = r"^(?i)(true|false)$"

# One CSV field after its separating comma: a quoted field with doubled quotes inside, or an
# unquoted run without commas. Lines get a leading comma, so every field, even an empty first
# one, is matched with at least its comma and no match is ever empty.
CSV_FIELD = r',("(?:[^"]|"")*+"|[^,]*+)'


# One CSV record and its line ending. Only a quote at the start of a field opens a quoted one, which may then
# hold line breaks; a quote that is never closed is plain text.
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"(?:[^"]|"")*+"{_PLAIN}|{_PLAIN})'
CSV_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_iso_date(text: str | Column) -> Column:
    """Date of text written exactly as yyyy-MM-dd naming a real calendar day, else null.

    The shape is checked by pattern and the parsed day is written back and compared, so
    lenient parsing (``2019-02-30`` rolled over, short fields) can never slip through.
    """
    t = _col(text)
    parsed = F.try_to_date(t, "yyyy-MM-dd")
    ok = t.rlike(ISO_DATE_TEXT) & (F.date_format(parsed, "yyyy-MM-dd") == t)
    return F.when(ok, parsed)


def is_valid_date_text(text: str | Column) -> Column:
    """True for null text or a real yyyy-MM-dd day; false for any other text."""
    t = _col(text)
    return t.isNull() | strict_iso_date(t).isNotNull()


def lenient_number(text: str | Column) -> Column:
    """Double of text that is an optional sign and digits with an optional decimal part
    (surrounding spaces ignored); any other text, NaN included, becomes null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(LENIENT_NUMBER_TEXT), t.cast("double"))


def null_if_nan(c: str | Column) -> Column:
    """Turn a floating NaN into SQL null so that sorts and sums treat it as missing."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def is_null_token(cell: str | Column) -> Column:
    """True when a raw CSV cell stands for a missing value."""
    c = _col(cell)
    return c.isNull() | (c == "") | c.isin(*NULL_TOKENS)


def csv_cell(cell: str | Column) -> Column:
    """The cell as text, or null when it is a missing-value token."""
    c = _col(cell)
    return F.when(~is_null_token(c), c)


def csv_records(text: str | Column) -> Column:
    """Split a CSV text into an array of records without their line endings. A line break inside a quoted
    field belongs to the field."""
    # The pattern also matches the empty rest after the last line ending or record.
    found = F.regexp_extract_all(_col(text), F.lit(CSV_RECORD), 1)
    return F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(1)))


def csv_fields(line: str | Column) -> Column:
    """Split one CSV line into an array of field texts.

    Double quotes enclose a field, which may then hold commas; a doubled quote inside is one
    quote. The enclosing quotes are removed.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def round_half_even_int(c: str | Column) -> Column:
    """Round a double to an integer value with ties to even, as a database assigning to INT."""
    return F.bround(_col(c), 0)


def probability_decimal(c: str | Column) -> Column:
    """A probability rounded to four places, ties to even, stored as decimal(5,4)."""
    return F.bround(_col(c), 4).cast("decimal(5,4)")
