"""Column expressions that render XML text safely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters XML 1.0 does not allow in a document: C0 controls other than tab,
# line feed and carriage return, and the two noncharacters at the end of the
# basic plane.
_FORBIDDEN = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\uFFFE\\uFFFF]"


def escape(c: Column) -> Column:
    """Escape text for an element body or a double-quoted attribute."""
    t = F.regexp_replace(c, _FORBIDDEN, "")
    t = F.replace(t, F.lit("&"), F.lit("&amp;"))
    t = F.replace(t, F.lit("<"), F.lit("&lt;"))
    t = F.replace(t, F.lit(">"), F.lit("&gt;"))
    t = F.replace(t, F.lit('"'), F.lit("&quot;"))
    # A parser turns a plain carriage return into a line feed, or drops it before one.
    return F.replace(t, F.lit("\r"), F.lit("&#13;"))


def element(name: str, value: Column, attrs: str = "") -> Column:
    """``<name attrs>value</name>``, or ``''`` when the value is null."""
    open_tag = f"<{name}{(' ' + attrs) if attrs else ''}>"
    return F.coalesce(F.concat(F.lit(open_tag), escape(value), F.lit(f"</{name}>")), F.lit(""))


def wrap(name: str, *children: Column) -> Column:
    """``<name>children...</name>``."""
    return F.concat(F.lit(f"<{name}>"), *children, F.lit(f"</{name}>"))
