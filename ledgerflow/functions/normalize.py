"""Column expressions that normalise staged bank-statement text.

Every function takes and returns a ``Column`` built only from Spark's
built-in functions, so the work stays inside whole-stage code generation
and never crosses into Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money as the ledger stores it: 19 digits, 4 of them after the point.
MONEY = "decimal(19,4)"

# Text accepted as a number once spaces and grouping marks are gone:
# optional sign, digits, at most one point with digits on at least one side.
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# ``\z`` is the very end: ``$`` would also match before a final line break.
# A month written as yyyyMM with a month from 01 to 12.
_VALID_PERIOD = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key(c: Column | str) -> Column:
    """Matching key for codes, IDs, periods, names and tax IDs.

    Comparisons ignore case and trailing spaces, so the key is the text
    upper-cased with trailing spaces removed.
    """
    return F.upper(F.rtrim(_col(c)))


def amount(c: Column | str) -> Column:
    """Parse amount text such as ``1 234,56`` or ``1,234.56`` into money.

    Spaces are removed. When a comma comes before a later dot the commas are
    grouping marks; otherwise, when a dot comes before a later comma, the dots
    are. Remaining commas are decimal marks. Anything that is not a plain
    signed number afterwards, or does not fit ``decimal(19,4)``, gives null.
    Values round half away from zero to four decimals.
    """
    s = F.replace(_col(c), F.lit(" "), F.lit(""))
    s = (
        F.when(s.like("%,%.%"), F.replace(s, F.lit(","), F.lit("")))
        .when(s.like("%.%,%"), F.replace(s, F.lit("."), F.lit("")))
        .otherwise(s)
    )
    s = F.replace(s, F.lit(","), F.lit("."))
    wide = F.when(s.rlike(_PLAIN_NUMBER), s).try_cast("decimal(38,4)")
    return wide.try_cast(MONEY)


def date(c: Column | str) -> Column:
    """Parse date text in the delivered styles into a ``DateType``.

    Only the first ten characters are read. Eight leading digits starting
    1-3 mean ``yyyyMMdd`` and must be the whole text. Otherwise ``-`` and
    ``/`` become ``.``; text starting with four digits (the first 1-3), any
    character and two digits is ``yyyy.MM.dd``, anything else ``d.M.yyyy``
    with a four-digit year. Impossible dates give null.
    """
    t = F.substring(_col(c), 1, 10)
    dotted = F.translate(t, "-/", "..")
    return (
        F.when(
            t.rlike(r"^[1-3][0-9]{7}"),
            F.when(t.rlike(r"^[0-9]{8}\z"), F.try_to_date(t, "yyyyMMdd")),
        )
        .when(
            dotted.rlike(r"^[1-3][0-9]{3}.[0-9]{2}"),
            F.when(
                dotted.rlike(r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z"),
                F.try_to_date(dotted, "yyyy.MM.dd"),
            ),
        )
        .when(
            dotted.rlike(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"),
            F.try_to_date(dotted, "d.M.yyyy"),
        )
    )


def period_is_valid(c: Column | str) -> Column:
    """True when the text is a ``yyyyMM`` month with month 01 to 12."""
    return F.coalesce(_col(c).rlike(_VALID_PERIOD), F.lit(False))


def period_first_day(c: Column | str) -> Column:
    """First day of a ``yyyyMM`` month, null for malformed text."""
    p = _col(c)
    return F.when(period_is_valid(p), F.try_to_date(p, "yyyyMM"))


def period_last_day(c: Column | str) -> Column:
    """Last day of a ``yyyyMM`` month, leap years included."""
    return F.last_day(period_first_day(c))


def client_address(city: Column | str, street: Column | str) -> Column:
    """One-line client address: trimmed city, ``,ul.``, street as stored."""
    return F.substring(F.concat(F.trim(_col(city)), F.lit(",ul."), _col(street)), 1, 100)


def entity_address(
    postcode: Column | str,
    town: Column | str,
    street: Column | str,
    house_no: Column | str,
    flat_no: Column | str,
) -> Column:
    """One-line company address: ``<postcode> <town>,<street> <house>[ m: <flat>]``."""
    flat = _col(flat_no)
    suffix = F.when(F.trim(flat) == "", F.lit("")).otherwise(F.concat(F.lit(" m: "), flat))
    return F.concat(
        _col(postcode), F.lit(" "), _col(town), F.lit(","), _col(street), F.lit(" "),
        _col(house_no), suffix,
    )


def tax_id_without_prefix(c: Column | str) -> Column:
    """Tax ID as the filing prints it, without its country prefix.

    Under three characters (after trailing spaces): unchanged. A leading
    ASCII letter drops the first two characters. The result loses trailing
    spaces.
    """
    t = _col(c)
    trimmed = F.rtrim(t)
    return (
        F.when(F.length(trimmed) < 3, t)
        .when(t.rlike("^[A-Za-z]"), F.rtrim(F.substring(t, 3, 1 << 30)))
        .otherwise(trimmed)
    )


def clean_text(c: Column | str) -> Column:
    """Remove characters the filing forbids from free text.

    Null or blank gives ``''``. The text is trimmed; the two characters
    backslash-n become one space; ``<``, ``>``, ``:`` and backslash become
    ``?``; ``/`` becomes ``!``; the first 255 characters are kept and
    trailing spaces removed.
    """
    t = F.trim(_col(c))
    t = F.replace(t, F.lit("\\n"), F.lit(" "))
    t = F.translate(t, "<>:\\/", "????!")
    t = F.rtrim(F.substring(t, 1, 255))
    return F.when(_col(c).isNull() | (F.trim(_col(c)) == ""), F.lit("")).otherwise(t)


def amount_text(c: Column | str) -> Column:
    """Money as the filing prints it: two decimals, half away from zero.

    No grouping marks; ``-`` for negatives; a null amount gives ``''``.
    """
    return F.coalesce(_col(c).cast("decimal(38,2)").cast("string"), F.lit(""))


def money_text(c: Column | str) -> Column:
    """Balance with exactly four decimals, null stays null."""
    return _col(c).cast("decimal(38,4)").cast("string")


def date_text(c: Column | str) -> Column:
    """A date as ``yyyy-MM-dd``."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def output_kind(c: Column | str) -> Column:
    """What a filing request asks for: ``headers``, ``details`` or ``filing``."""
    o = F.lower(F.rtrim(_col(c)))
    return F.when(o == "headers", "headers").when(o == "details", "details").otherwise("filing")
