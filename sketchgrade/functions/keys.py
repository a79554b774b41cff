"""Keys parsed from rater-export ids of the form ``<activity>_<account>.png``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def activity_key(external_id: Column | str) -> Column:
    """First ``_``-separated token of the id."""
    return F.get(F.split(_col(external_id), "_"), 0)


def account_key(external_id: Column | str) -> Column:
    """Second ``_``-separated token after a literal trailing ``.png`` is removed.

    Only a trailing ``.png`` is removed, so an account containing ``png``
    is kept intact.  A missing token gives null; later tokens are ignored.
    """
    stem = F.regexp_replace(_col(external_id), r"\.png$", "")
    return F.get(F.split(stem, "_"), 1)


def well_formed_id(external_id: Column | str) -> Column:
    """True for ``<activity>_<account>.png`` with one ``_`` and non-empty parts."""
    return F.coalesce(_col(external_id).rlike(r"^[^_]+_[^_]+\.png$"), F.lit(False))
