"""Quality classifier: perplexity under an n-gram model of trusted text.

For each language an interpolated, modified Kneser-Ney model is counted on all
trusted documents. Its n-grams are of up to five bytes as they stand in the
text, and the table of their counts is spread over the cluster: it grows with
the text it has seen. The documents of a language are dealt to splits, each split
asks once for every n-gram in it, and a join brings it their probabilities.

Trusted documents set the limits too, so none may be scored by a model that has
learnt from it: documents of even splits are scored by what odd ones taught, and
the other way round. A document is rejected when its perplexity lies outside the
quantiles of its language's trusted documents. As chance moves a short text
further, what is compared is the distance from the language's median in units of
what chance gives a text of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from doorgrid.llm.batches import SLICE_BYTES, text_slices
from doorgrid.llm.scratch import stored

#: Bytes in the longest n-grams.
ORDER = 5
#: Text in a split. Larger splits ask for fewer n-grams in all, but are held in memory.
SPLIT_BYTES = 48 << 20
#: Trusted documents outside these quantiles of their language would be rejected themselves.
LOW_QUANTILE, HIGH_QUANTILE = 0.005, 0.995


def grams(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yields ``(first byte, n-grams)``: for each byte itself and the four before it, as one number.

    Zeros stand before a text. A long text comes in several parts.
    """
    for a in range(0, len(data), SLICE_BYTES):
        from_ = max(0, a - ORDER + 1)
        part = data[from_ : a + SLICE_BYTES].astype(np.int64)
        out = part.copy()
        for k in range(1, ORDER):
            out[k:] |= part[:-k] << (8 * k)
        starts = bounds[np.searchsorted(bounds, from_) : np.searchsorted(bounds, from_ + len(part))] - from_
        for k in range(ORDER - 1):
            inside = starts[starts + k < len(part)] + k
            out[inside] &= (1 << 8 * (k + 1)) - 1
        yield a, out[a - from_ :]


def _rows_and_grams(texts: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yields ``(rows, n-grams)`` for parts of the texts: of each byte."""
    for at, data, bounds in text_slices(texts["text"]):
        for first, found in grams(data, bounds):
            inside = np.clip(bounds, first, first + len(found))
            yield np.repeat(np.arange(at, at + len(bounds) - 1), np.diff(inside)), found


def _count(texts: pa.Table, trusted: pa.Table) -> pa.Table:
    """Every n-gram in a split, and how often it occurs in the split's trusted documents."""
    lesson = pc.is_in(texts["doc_id"], trusted["doc_id"].combine_chunks()).to_numpy().astype(np.int64)
    asked, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for rows, found in _rows_and_grams(texts):
        some, n = np.unique(found << 1 | lesson[rows], return_counts=True)
        asked.append(some >> 1)
        counts.append(n * (some & 1))
    gram, place = np.unique(np.concatenate(asked), return_inverse=True)
    n = np.bincount(place, np.concatenate(counts), len(gram)).astype(np.int64)
    same = texts.select(["split", "lang"]).take(pa.array(np.zeros(len(gram), np.int64)))
    return same.append_column("gram", pa.array(gram)).append_column("n", pa.array(n))


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log probability of the last byte of each n-gram given those before it.

    ``grams`` are distinct, agree in their last byte but one, and include all
    counted ones of that kind; what is only asked for has count 0.

    Every order subtracts one of three discounts from a count, by its size, and
    gives what that frees to the order below. Lower orders count in how many
    different contexts an n-gram occurs, not how often.
    """
    levels, n = [], counts
    for order in range(ORDER, 1, -1):
        levels.append((grams, n))
        grams, place = np.unique(grams & ((1 << 8 * (order - 1)) - 1), return_inverse=True)
        levels[-1] += (place,)
        n = np.bincount(place, n > 0, len(grams)).astype(np.int64)
    likely = np.full(len(grams), 1 / 256)
    for found, n, place in reversed(levels):
        once, twice, thrice, four = (max(1, np.count_nonzero(n == k)) for k in (1, 2, 3, 4))
        share = once / (once + 2 * twice)
        steps = [1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice]
        discount = np.array([0, *(np.clip(d, 0.1 * k, 0.9 * k) for k, d in enumerate(steps, 1))])[np.minimum(n, 3)]
        context = np.unique(found >> 8, return_inverse=True)[1]
        total = np.bincount(context, n)
        freed = np.where(total > 0, np.bincount(context, discount) / np.maximum(total, 1), 1)
        likely = (n - discount) / np.maximum(total, 1)[context] + freed[context] * likely[place]
    return np.log(likely)


def _train(rows: pd.DataFrame) -> pd.DataFrame:
    """Probabilities for even and odd splits, of n-grams in one language with the same last byte but one."""
    found, even, odd = (rows[c].to_numpy() for c in ("gram", "even", "odd"))
    # Where the other half has nothing to teach, all trusted text does.
    return rows[["lang", "gram"]].assign(for_even=kneser_ney(found, odd if odd.any() else even), for_odd=kneser_ney(found, even if even.any() else odd))


def _score(texts: pa.Table, likely: pa.Table) -> pa.Table:
    """``doc_id, lang, loss, size`` of a split's documents; loss is the mean surprise of their ``size`` bytes."""
    known = likely["gram"].to_numpy()
    order = np.argsort(known)
    known, surprise = known[order], -likely["likely"].to_numpy()[order]
    total, length = np.zeros(len(texts)), np.zeros(len(texts))
    for rows, found in _rows_and_grams(texts):
        first, last = rows[0], rows[-1] + 1
        total[first:last] += np.bincount(rows - first, surprise[np.searchsorted(known, found)])
        length[first:last] += np.bincount(rows - first)
    return pa.table({"doc_id": texts["doc_id"], "lang": texts["lang"], "loss": total / np.maximum(length, 1), "size": length})


def _losses(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id, lang, loss, size`` of texts that have a language and aren't empty.

    All steps are one plan, in which the texts are dealt to their splits once.
    """
    halves = F.floor(F.sum(F.octet_length("text")) / (2 * SPLIT_BYTES)) + 1
    sizes = F.broadcast(stored(texts.groupBy("lang").agg((2 * halves).alias("splits"))))
    by_id, by_text = (F.pmod(F.xxhash64(c), "splits") for c in ("doc_id", "text"))
    split = F.when(F.col("doc_id").isNull(), by_text).otherwise(by_id).alias("split")
    dealt = texts.join(sizes, "lang").select("lang", split, "doc_id", "text").groupBy("lang", "split")

    named = texts.select("doc_id", "lang").distinct().join(trusted, "doc_id").join(sizes, "lang")
    lessons = named.select(F.col("lang").alias("lang"), by_id.alias("split"), F.col("doc_id").alias("doc_id")).groupBy("lang", "split")
    asked = dealt.cogroup(lessons).applyInArrow(_count, "split long, lang string, gram long, n long").repartition("lang", "gram").where("lang is not null and gram is not null")
    even, odd = (F.sum(F.when(F.col("split") % 2 == k, F.col("n")).otherwise(0)).alias(c) for k, c in enumerate(("even", "odd")))
    counts = asked.groupBy("lang", "gram").agg(even, odd)
    before_last = F.shiftright("gram", 8).bitwiseAND(F.lit(255))
    model = counts.groupBy("lang", before_last.alias("before_last")).applyInPandas(_train, "lang string, gram long, for_even float, for_odd float")
    likely = F.when(F.col("split") % 2 == 0, F.col("for_even")).otherwise(F.col("for_odd")).alias("likely")
    # The counts go along only because both uses of the table then share one exchange.
    answers = asked.join(model.hint("shuffle_hash"), ["lang", "gram"]).select("split", "lang", "gram", "n", likely).groupBy("lang", "split")
    return dealt.cogroup(answers).applyInArrow(_score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang string, loss double, size double")


def judge_quality(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity, keep`` for each row of ``documents(doc_id, text, lang)``.

    ``trusted(doc_id)`` names the documents to learn from. Null and empty texts
    are rejected. A document without a language, or in one that no trusted text
    is in, can't be judged: it is kept, with a null perplexity. Repeated rows
    each get a row. Other columns play no part.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    trusted = trusted.select(F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id")).dropna().distinct()
    scores = stored(_losses(texts.where("length(text) > 0 and lang is not null"), trusted))
    lessons = scores.join(trusted, "doc_id", "left_semi")
    usual = stored(lessons.groupBy("lang").agg(F.percentile_approx("loss", 0.5, 10_000).alias("median")))
    off = (F.col("loss") - F.col("median")) * F.sqrt("size")
    ends = F.percentile_approx(off, [LOW_QUANTILE, HIGH_QUANTILE], 10_000).alias("ends")
    limits = lessons.join(F.broadcast(usual), "lang").groupBy("lang", "median").agg(ends)
    inside = F.coalesce(off.between(F.col("ends")[0], F.col("ends")[1]), F.lit(True))
    loss = F.when(F.col("ends").isNotNull(), F.col("loss")).alias("loss")
    judged = scores.join(F.broadcast(limits), "lang", "left").select("doc_id", "lang", loss, inside.alias("keep"))
    rest = texts.where("text is null or text = '' or lang is null")
    judged = judged.unionByName(rest.select("doc_id", "lang", F.lit(None).cast("double").alias("loss"), F.coalesce(F.length("text") > 0, F.lit(False)).alias("keep")))
    return judged.select("doc_id", "lang", F.exp("loss").alias("perplexity"), "keep")
