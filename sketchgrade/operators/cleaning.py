"""Column renaming, projection and value clean-up."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_headers(df: DataFrame, remove: Iterable[str] = ("body_result_extensions_",),
                      replacements: dict[str, str] | None = None) -> DataFrame:
    """Lower-case names, turn spaces into ``_``, drop the given texts.

    ``remove`` texts are taken out wherever they occur, after spaces become
    underscores, so ``Body Result Extensions Left Gas`` and
    ``body_result_extensions_left_gas`` both become ``left_gas``.
    Raises ``ValueError`` if two columns end up with the same name.
    """
    replacements = replacements or {}
    new_names = []
    for name in df.columns:
        new = name.lower().replace(" ", "_")
        for text in remove:
            new = new.replace(text.lower().replace(" ", "_"), "")
        for bad, good in replacements.items():
            new = new.replace(bad, good)
        new_names.append(new)
    _check_unique(df.columns, new_names)
    return df.toDF(*new_names)


def strip_prefixes(df: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Remove every occurrence of each prefix text from column names."""
    new_names = []
    for name in df.columns:
        new = name
        for p in prefixes:
            new = new.replace(p, "")
        new_names.append(new)
    _check_unique(df.columns, new_names)
    return df.toDF(*new_names)


def _check_unique(old: list[str], new: list[str]) -> None:
    seen: dict[str, str] = {}
    for o, n in zip(old, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {o!r} both become {n!r}")
        seen[n] = o


def fill_absent(df: DataFrame, cols: Iterable[str], token: str = "absent") -> DataFrame:
    """Replace null in the named token columns by ``token``."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(token)) for c in cols})


def merge_class(df: DataFrame, cols: Iterable[str], old: str = "ignore", new: str = "reject") -> DataFrame:
    """Rewrite whole values equal to ``old`` as ``new`` in the named columns."""
    return df.withColumns({c: F.when(F.col(c) == old, F.lit(new)).otherwise(F.col(c)) for c in cols})
