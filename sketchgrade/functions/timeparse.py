"""Parsing of the client time text in the canvas log.

Two shapes are accepted, both read as UTC:

* ``yyyy-MM-dd HH:mm:ss`` with an optional fraction;
* ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction and a trailing ``Z``.

Anything else (slashed dates, ``not recorded``, empty text, null, or an
impossible date) gives null.  The text is matched against a regular
expression first so that partial or lenient parses cannot slip through, and
the zone is parsed explicitly so the result does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
ISO_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
EITHER_FORM = r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}(?:\.\d{1,9})?|T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?Z)$"


def parse_client_time(col: Column | str) -> Column:
    """Parse client time text to a timestamp, or null.

    One regular expression admits exactly the two shapes; the text, with a
    ``Z`` (UTC) appended to the space form, then goes through Spark's
    built-in timestamp parser, which is much cheaper per row than a
    pattern-driven formatter.  Fractions beyond microseconds are truncated.
    """
    c = F.col(col) if isinstance(col, str) else col
    zoned = F.when(c.endswith("Z"), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(EITHER_FORM), F.try_to_timestamp(zoned))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
