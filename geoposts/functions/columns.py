"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts found in crawled records: ISO-like text and the English
# "Dec 9, 2013 8:58:41 AM" form.  The first layout that parses wins.
DEFAULT_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "MMM d, yyyy h:mm:ss a")

# Marker colours cycled by index (owner rank, cluster number).
PALETTE = [
    "red",
    "orange",
    "yellow",
    "green",
    "blue",
    "purple",
    "brown",
    "pink",
    "white",
    "gray",
    "lime",
    "bisque",
    "gold",
    "azure",
    "indigo",
    "navy",
    "aquamarine",
    "palegreen",
    "wheat",
    "olive",
]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Session time zones without daylight-saving shifts, where a parsed instant
# converts back to exactly the wall-clock value that was written.
_FIXED_ZONES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "Zulu", "Etc/Zulu", "Universal", "Etc/Universal"}


def _session_zone_is_fixed() -> bool:
    from pyspark.sql import SparkSession

    session = SparkSession.getActiveSession()
    if session is None:
        return False
    zone = session.conf.get("spark.sql.session.timeZone")
    return zone in _FIXED_ZONES or bool(re.fullmatch(r"(UTC|GMT)?[+-]\d{2}:\d{2}", zone or ""))


def parse_timestamp(c: str | Column, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """Parse text as a zone-less timestamp; the first format that fits wins.

    In a session whose time zone has no daylight-saving shifts (UTC on a
    cluster), ``try_to_timestamp`` parses once and the instant converts back
    to the written wall-clock value exactly.  Otherwise ``try_to_timestamp``
    only decides whether a format fits (null instead of an error under ANSI
    mode) and ``to_timestamp_ntz`` reads the wall-clock value without the
    session zone, so a local time in a daylight-saving gap is not shifted.
    """
    c = col_of(c)
    fixed = _session_zone_is_fixed()
    parsed = []
    for fmt in formats:
        if fixed:
            value = F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")
        else:
            value = F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))
        lead = _leading_class(fmt)
        # A format that cannot match the first character is skipped, which
        # spares the parser a thrown and caught exception per value.
        parsed.append(F.when(c.rlike(f"^{lead}"), value) if lead else value)
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def _leading_class(fmt: str) -> str | None:
    """Character class the first character of text in ``fmt`` must belong to, if fixed."""
    if fmt.startswith(("MMM", "EEE")):
        return "[A-Za-z]"
    if fmt[:1] and fmt[0] in "yuMdDHhKkmsS":
        return "[0-9]"
    return None


def repair_years(c: str | Column) -> Column:
    """Undo the year corruption of time-taken text: 1000 means 2000, 0001 means 2001.

    Every occurrence is replaced, the first substitution before the second,
    and before any parsing.
    """
    c = col_of(c)
    return F.replace(F.replace(c, F.lit("1000"), F.lit("2000")), F.lit("0001"), F.lit("2001"))


def to_long(c: str | Column) -> Column:
    """Text count to BIGINT, ignoring surrounding white space; null when not an integer."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "").try_cast("bigint")


def letters_and_digits(c: str | Column) -> Column:
    """Keep only Unicode letters and digits, as shown in marker captions."""
    return F.regexp_replace(col_of(c), r"[^\p{L}\p{N}]", "")


def shown(c: str | Column) -> Column:
    """Text of a value for a caption; a missing value reads 'None'."""
    return F.coalesce(col_of(c).cast("string"), F.lit("None"))


def palette_color(index: str | Column) -> Column:
    """Palette entry at ``index`` modulo the palette length (0-based)."""
    colours = F.array(*[F.lit(x) for x in PALETTE])
    return F.get(colours, F.pmod(col_of(index), F.lit(len(PALETTE))))


def month_name(month: str | Column) -> Column:
    """Full English month name for a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), col_of(month), F.lit(1)), "MMMM")


def validate_size(n: int | None, name: str = "n") -> None:
    """Sizes are integers >= 0; ``None`` means no limit."""
    if n is None:
        return
    if isinstance(n, bool) or not isinstance(n, int):
        raise ValueError(f"{name} must be an integer, got {n!r}")
    if n < 0:
        raise ValueError(f"{name} must be >= 0, got {n}")
