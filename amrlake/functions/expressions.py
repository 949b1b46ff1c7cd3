"""Column expressions for normalizing raw text and formatting results.

All of these are built from ``pyspark.sql.functions`` so they run inside
whole-stage codegen; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Decimal or exponent notation, the only text accepted as a number.  Spark's own
# cast is more lenient (it takes "4d", "nan", "inf", "0x1p2"), so the text is
# checked against this pattern first.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: ColumnOrName) -> Column:
    """True when the text, trimmed of spaces, is a plain decimal or exponent number."""
    return F.coalesce(F.trim(_col(c)).rlike(NUMBER_PATTERN), F.lit(False))


def lenient_double(c: ColumnOrName) -> Column:
    """Text to double when it is a plain number (``" 4 "``, ``".5"``, ``"1.28e2"``), else NULL.

    Fractions such as ``8/4``, qualified values such as ``>4``, ``nan``, ``inf``,
    ``1_0``, booleans and empty text all give NULL; the row itself is kept.
    """
    text = F.trim(_col(c))
    return F.when(is_number_text(c), text.try_cast("double"))


def lenient_long(c: ColumnOrName) -> Column:
    """Text to a whole number under the same rule, dropping any fraction toward zero."""
    return lenient_double(c).try_cast("long")


def year_prefix(c: ColumnOrName) -> Column:
    """The integer of the first four characters when they are all digits, else NULL.

    ``2021-03-04T...`` and ``20210304`` give 2021, ``99`` gives 99, ``n/a`` and
    empty text give NULL.  Dates are not otherwise validated.
    """
    head = F.substring(_col(c), 1, 4)
    return F.when(head.rlike("^[0-9]+$"), head.try_cast("int"))


def date_year(c: ColumnOrName) -> Column:
    """The year of a date text only when it starts with four digits (``2019-05-17``, ``2019``)."""
    head = F.substring(_col(c), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.try_cast("int"))


def flatten_ids(c: ColumnOrName, sep: str = ";") -> Column:
    """Publication ids: a JSON list becomes its elements joined by ``sep``.

    ``[101,102]`` gives ``101;102`` and ``[]`` an empty string; any other text is
    kept as it is, except empty text and ``0``, which give NULL.
    """
    text = _col(c)
    as_list = F.from_json(text, "array<string>")
    return (
        F.when(F.ltrim(text).startswith("[") & as_list.isNotNull(), F.array_join(as_list, sep))
        .when((text == "") | (text == "0"), F.lit(None).cast("string"))
        .otherwise(text)
    )


def round_half_away(c: ColumnOrName, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, half away from zero on the scaled double.

    This is ``round(x * 10^d) / 10^d``: 1.005 is stored as 1.00499..., scales to
    100.49999... and so gives 1.0, where Spark's ``round(x, 2)`` would give 1.01.
    """
    scale = float(10**digits)
    return F.round(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_even(c: ColumnOrName, digits: int = 1) -> Column:
    """Round to ``digits`` places with ties to even on the scaled double (6.25 gives 6.2)."""
    scale = float(10**digits)
    return F.bround(_col(c) * F.lit(scale), 0) / F.lit(scale)


def percent_of(part: ColumnOrName, whole: ColumnOrName, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded half to even; 0 when the whole is 0 or NULL."""
    ratio = F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))
    return F.coalesce(round_half_even(ratio, digits), F.lit(0.0))


def format_count(label: ColumnOrName, n: ColumnOrName) -> Column:
    """``label: 1,234``, the count written with comma thousands separators."""
    return F.concat(_col(label), F.lit(": "), F.format_number(_col(n), 0))


def utc_date(c: ColumnOrName) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(micros_per_day)).cast("int"))


def snapshot_prefix(c: ColumnOrName) -> Column:
    """The pathogen prefix of a snapshot file name, the text before ``_amr_``."""
    return F.substring_index(_col(c), "_amr_", 1)


def snapshot_date(c: ColumnOrName) -> Column:
    """The ``YYYYMMDD`` day stamp of a snapshot file name as text (``..._amr_20240108.json``)."""
    return F.regexp_extract(_col(c), r"_amr_([0-9]{8})[.]json$", 1)


def snapshot_year(c: ColumnOrName) -> Column:
    """The year of a snapshot file's day stamp."""
    return F.substring(snapshot_date(c), 1, 4).try_cast("int")
