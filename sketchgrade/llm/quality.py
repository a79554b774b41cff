"""Filter documents by their perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model over characters, one
per language.  Its counts come from all trusted texts: tasks count n-grams,
and a sum by language and n-gram spreads them over the shuffle partitions.  A
document passes while its perplexity lies within what trusted documents of
its language show, given as quantiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sketchgrade.llm.filters import bit_filter, may_contain
from sketchgrade.llm.language import ORDER, CharacterModels, Characters, ngrams, untrained
from sketchgrade.llm.words import BLOCK, text_blocks


def fit_trusted(trusted: DataFrame) -> CharacterModels:
    """Learn from ``lang, text`` of trusted documents; null languages count as one of their own."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        characters = Characters()
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for first, block in text_blocks(batch.column(1)):
                own = langs[first : first + len(block)]
                for lang in set(own.tolist()):
                    codes, _ = characters([t for t, x in zip(block, own) if x == lang])
                    keys, n = np.unique(ngrams(codes, ORDER), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()),
                                                      pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "key", "n"])

    rows = (trusted.select(F.coalesce("lang", F.lit("")).alias("lang"), "text").mapInArrow(count, "lang string, key bigint, n bigint")
            .groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas())
    if rows.empty:
        return untrained()
    top = {}
    for lang, part in rows.groupby("lang"):
        keys = part["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        top[lang] = keys[order], part["n"].to_numpy(np.int64)[order]
    return CharacterModels(top, modified=True)


def perplexity(text: Column | str, lang: Column | str, models: CharacterModels) -> Column:
    """Perplexity per character of a whole text under its language's model.

    Languages without trusted text use the model that fits the text best.  A
    null or empty text has that of a blank.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array, langs: pa.Array) -> pa.Array:
        characters, out = Characters(), [np.zeros(0)]
        column = {name: i for i, name in enumerate(models.languages)}
        langs = langs.to_pylist()
        for first, block in text_blocks(texts, BLOCK):
            entropy = models.entropies(*characters(block))
            own = np.array([column.get(x or "", -1) for x in langs[first : first + len(block)]])
            out.append(np.exp(np.where(own < 0, entropy.min(axis=1), entropy[np.arange(len(own)), own])))
        return pa.array(np.concatenate(out))

    return score(text, lang)


def rate_quality(documents: DataFrame, trusted_ids: DataFrame, quantiles: tuple[float, float] = (0.001, 0.995)) -> DataFrame:
    """Perplexity of every document and whether it passes.

    ``trusted_ids`` has the ``doc_id`` of trusted documents.  Returns
    ``doc_id``, ``lang``, ``perplexity``, ``lowest``, ``highest`` (the limits
    of its language, from trusted documents; without any, those of all) and
    ``keep``.  Repeated rows stay repeated; without any trusted document all pass.
    """
    ids = trusted_ids.select("doc_id").distinct()
    known = documents.sparkSession.sparkContext.broadcast(bit_filter(ids.select(F.xxhash64("doc_id").alias("id")), "id"))

    @F.arrow_udf("boolean")
    def may_be_trusted(hashes: pa.Array) -> pa.Array:
        return pa.array(may_contain(known.value, hashes.to_numpy(zero_copy_only=False)))

    # only texts that may be trusted are shuffled, and at every size in the same way
    models = fit_trusted(documents.where(may_be_trusted(F.xxhash64("doc_id"))).join(ids.hint("merge"), "doc_id", "left_semi"))
    scored = documents.select("doc_id", "lang", perplexity("text", "lang", models).alias("perplexity")).checkpoint()
    cut = F.percentile_approx("perplexity", list(quantiles), 10_000)
    trusted = scored.join(ids, "doc_id", "left_semi")
    limits = trusted.groupBy(F.col("lang").alias("name")).agg(cut.alias("own"))
    everything = trusted.agg(cut.alias("all")).first()[0] or [None, None]
    limit = [F.coalesce(F.get("own", i), F.lit(everything[i]).cast("double")) for i in (0, 1)]
    return (scored.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("name")), "left")
            .select("doc_id", "lang", "perplexity", limit[0].alias("lowest"), limit[1].alias("highest"))
            .withColumn("keep", F.coalesce(F.col("perplexity").between(F.col("lowest"), F.col("highest")), F.lit(True))))
