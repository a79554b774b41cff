"""Token handling for the panel columns of the impacts and molecule tasks.

Panel tokens look like ``carbon_dioxide_low`` or ``temperature_high``.
These helpers keep the text semantics the scoring rules rely on:
``first_match`` gives null when nothing matches (not an empty string) and
``remove_first`` removes only the leftmost match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Level words, in rank order.
LEVELS = ["low", "medium", "high"]
# Ordinal scale used by the molecule task: "absent" ranks below every level.
ORDINAL_LEVELS = ["absent", "low", "medium", "high"]
# Gas names drawn in the panels.
GASES = ["carbon_dioxide", "methane", "nitrogen_dioxide", "sulfur_dioxide"]
# Human activities drawn in the impacts panels.
HUMAN_FACTORS = ["combustion", "livestock", "forest_cover", "gas_capture"]
# Energy-transfer tokens.
TRANSFER_TOKENS = ["more_energy_in", "equal_energy_in", "more_energy_out"]

# Patterns that pull apart a token, as alternations tried left to right.
LEVEL_PATTERN = "high|medium|low"
LEVEL_SUFFIX_PATTERN = "_high|_medium|_low"
ORDINAL_PATTERN = "absent|low|medium|high"
GAS_NAME_PATTERN = "absent|carbon_dioxide|methane|nitrogen_dioxide|sulfur_dioxide"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match(col: Column | str, pattern: str) -> Column:
    """Leftmost match of ``pattern`` in ``col``; null when there is none."""
    return F.regexp_substr(_col(col), F.lit(pattern))


def remove_first(col: Column | str, pattern: str) -> Column:
    """Remove the leftmost match of ``pattern``; unmatched text is unchanged."""
    return F.regexp_replace(_col(col), f"(?s)^(.*?)(?:{pattern})", "$1")


def encode_level(col: Column | str) -> Column:
    """Whole-value recode: low/medium/high to "1"/"2"/"3", null to "0".

    Any other text is kept as it is, so it stays visible to the rules and
    to the models as its own category.
    """
    c = _col(col)
    return (F.when(c.isNull(), F.lit("0"))
            .when(c == "low", F.lit("1"))
            .when(c == "medium", F.lit("2"))
            .when(c == "high", F.lit("3"))
            .otherwise(c))


def ordinal_rank(col: Column | str, levels: list[str] = ORDINAL_LEVELS) -> Column:
    """Position of the value in ``levels`` from 0; null for anything else."""
    c = _col(col)
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), c)
    return F.when(pos > 0, (pos - 1).cast("int"))


def vocabulary(prefixes: list[str], levels: list[str] = LEVELS) -> list[str]:
    """``<prefix>_<level>`` for every prefix and level."""
    return [f"{p}_{lv}" for p in prefixes for lv in levels]


def panel_vocabulary() -> dict[str, list[str]]:
    """Expected tokens per impacts panel field."""
    return {
        "transferred_energy": list(TRANSFER_TOKENS),
        "gas": vocabulary(GASES),
        "human_factor": vocabulary(HUMAN_FACTORS),
        "temperature": vocabulary(["temperature"]),
        "absorbed_energy": vocabulary(["absorbed_energy"]),
        "ice": vocabulary(["ice"]),
    }
