"""Parsing of the dialler's call-time text into wall-clock timestamps.

Each accepted layout is validated by one regular expression and split into
its parts, which ``try_make_timestamp_ntz`` assembles: impossible dates (31/02)
give null, and no session time zone or daylight-saving gap is involved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.functions.expressions import collapse_ws


@dataclass(frozen=True)
class CallTimeFormat:
    """A call-time layout: a validating regex, the separators between its
    parts, and the position (1-based, 0 = absent) of each part once split."""

    name: str
    regex: str
    separators: str
    year: int
    month: int
    day: int
    hour: int = 0
    minute: int = 0
    second: int = 0

    def parse(self, s: Column) -> Column:
        """One regex test and one split; invalid dates (31/02) give null."""
        parts = F.split(s, self.separators)

        def part(i: int) -> Column:
            if i == 0:
                return F.lit(0)
            return F.try_element_at(parts, F.lit(i)).try_cast("int")

        ts = F.try_make_timestamp_ntz(
            part(self.year), part(self.month), part(self.day),
            part(self.hour), part(self.minute), part(self.second),
        )
        # Spark takes second 60 as the next minute, and there is no year 0.
        real = (part(self.second) < 60) & (part(self.year) > 0)
        return F.when(s.rlike(self.regex) & real, ts)


# The dialler's own layout: day/month/year hour:minute:second, one or two
# digits per part and a four-digit year.
PRIMARY_FORMAT = CallTimeFormat(
    "d/M/yyyy H:m:s",
    r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$",
    "[/ :]", year=3, month=2, day=1, hour=4, minute=5, second=6,
)

# Layouts tried, in order, for files in which no line has the primary layout.
FALLBACK_FORMATS = (
    CallTimeFormat("d/M/yyyy H:m", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$",
                   "[/ :]", year=3, month=2, day=1, hour=4, minute=5),
    CallTimeFormat("d/M/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$", "/", year=3, month=2, day=1),
    CallTimeFormat("d-M-yyyy H:m:s", r"^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}:\d{1,2}$",
                   "[- :]", year=3, month=2, day=1, hour=4, minute=5, second=6),
    CallTimeFormat("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
                   "[- :]", year=1, month=2, day=3, hour=4, minute=5, second=6),
)


def clean_call_time(raw: Column) -> Column:
    """The call-time text with white space stripped and inner runs made one space.

    Most values are already clean; they skip the two Unicode-aware regexes.
    """
    return F.when(raw.rlike(PRIMARY_FORMAT.regex), raw).otherwise(collapse_ws(raw))


def parse_primary(s: Column) -> Column:
    return PRIMARY_FORMAT.parse(s)


def parse_fallback(s: Column, formats=FALLBACK_FORMATS) -> Column:
    """First fallback layout that yields a valid timestamp, else null."""
    return F.coalesce(*[f.parse(s) for f in formats])
