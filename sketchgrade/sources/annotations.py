"""The rater export: one record per annotation, answers held as raw JSON.

A record's ``label_json`` is either a JSON object from rubric item to
verdict, the JSON string ``"Skip"``, or (rarely) truncated text that is not
JSON at all.  :func:`parse_records` classifies every record without a
Python UDF.  Of a key that an answer object repeats, the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import account_key, activity_key

ANSWER_MAP = "map<string,string>"

# Rubric items per task, as keys of the answer object, with the column
# name each becomes (keys with symbols get plain names).
MOLECULE_ITEMS = {
    "molecule": "molecule",
    "concentration": "concentration",
    "absorption": "absorption",
    "transfer": "transfer",
}
IMPACT_ITEMS = {
    "transfer": "transfer",
    "temperature": "temperature",
    "absorption": "absorption",
    "ice": "ice",
    "human_activity_+_molecule": "human_activity_molecule",
    "molecule_concentration": "molecule_concentration",
    "human_activity_concentration": "human_activity_concentration",
}
SYSTEM_ITEMS = {
    "absorption_&_emission_": "absorption_and_emission",
    "deflection": "deflection",
}


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per annotation_id; exported-twice records are exact copies."""
    return df.dropDuplicates(["annotation_id"])


def _last_values(answers: Column) -> Column:
    """A map parsed from JSON, with the last value of each repeated key."""
    keys = F.map_keys(answers)
    last = F.filter(F.map_entries(answers), lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e.key))
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(answers)


def parse_records(df: DataFrame) -> DataFrame:
    """Add ``answers``, ``is_object``, ``is_skip``, ``is_valid`` and the keys."""
    raw = F.col("label_json")
    answers = F.from_json(raw, ANSWER_MAP)
    trimmed = F.ltrim(raw)
    # followed by a 0 in an array, text is one JSON value and nothing more
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    elements = F.from_json(F.concat(F.lit("["), raw, F.lit(",0]")), "array<string>", strict)
    any_json = F.coalesce(F.size(elements) == 2, F.lit(False))
    is_object = answers.isNotNull() & trimmed.startswith("{") & any_json
    is_skip = trimmed.startswith('"') & any_json & (F.get_json_object(raw, "$") == "Skip")
    return df.select(
        "*",
        F.when(is_object, _last_values(answers)).alias("answers"),
        F.coalesce(is_object, F.lit(False)).alias("is_object"),
        F.coalesce(is_skip, F.lit(False)).alias("is_skip"),
        F.coalesce(is_object | any_json, F.lit(False)).alias("is_valid"),
        activity_key("external_id").alias("activity_business_key"),
        account_key("external_id").alias("user_business_key"),
    )


def answer(item_key: str) -> Column:
    """The verdict text under ``item_key``; null when missing or not an object."""
    return F.try_element_at(F.col("answers"), F.lit(item_key))


def task_records(df: DataFrame, task: str) -> DataFrame:
    """Distinct, parsed, valid-JSON records of one task."""
    parsed = parse_records(distinct_records(df.where(F.col("task") == task)))
    return parsed.where("is_valid")


def flatten_answers(df: DataFrame, items: dict[str, str]) -> list:
    """Columns holding each item's answer, named as in ``items``."""
    return [answer(key).alias(name) for key, name in items.items()]

