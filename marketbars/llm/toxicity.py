"""Toxicity classifier learnt from confirmed toxic texts and unlabelled ones.

The unlabelled texts hold toxic ones too, so they are no negatives.  With the share of toxic texts
known, the risk on negatives is the risk on unlabelled texts less that share of the risk on toxic
ones.  A flexible model can drive this difference below zero, which means overfitting; the
learner then steps back on that part (non-negative positive-unlabelled learning).

The model is linear in the words and word beginnings that a text has, by 64-bit hash.  It is fitted on a sample with
a bounded number of texts.  Tasks extract and select the features, so that the fit gets no text, only
which selected features each has.  Scoring runs over all texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.texts import PUNCTUATION, chunks, mix, text_bytes, word_hashes
from marketbars.sources.stored import store_table

#: Distinct toxic texts that must have a feature, and how many standard errors its share in toxic texts must lie above that in the others.
LEAST_TEXTS, LEAST_EXCESS = 5, 4.0
#: Bytes of a word's beginning that count as a feature beside the word, for languages that build words.
BEGINNING = 6


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of each of its distinct words and word beginnings, by text and hash."""
    owners, hashes = [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
    for first, last in chunks(text_bytes(column)[1]):
        part = column.slice(first, last - first)
        words, counts = word_hashes(part, PUNCTUATION)
        starts = mix(word_hashes(part, PUNCTUATION, BEGINNING)[0])
        owner = np.tile(np.repeat(np.arange(first, last, dtype=np.int32), counts), 2)
        found = np.append(words, starts)
        order = np.lexsort((found, owner))
        owner, found = owner[order], found[order]
        fresh = np.ones(len(owner), bool)
        fresh[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
        owners.append(owner[fresh])
        hashes.append(found[fresh])
    return np.concatenate(owners), np.concatenate(hashes)


@dataclass
class ToxicityModel:
    words: np.ndarray  # sorted hashes
    weights: np.ndarray
    offset: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Between 0 and 1 for every text; empty and null texts get the score of a text without known words."""
        out = [np.zeros(0)]
        offsets = text_bytes(column)[1]
        for first, last in chunks(offsets):
            part, sums = column.slice(first, last - first), np.zeros(last - first)
            if len(self.words):
                seen = []
                for longest in (None, BEGINNING):
                    found, counts = word_hashes(part, PUNCTUATION, longest)
                    found = mix(found) if longest else found
                    place = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
                    hits = np.flatnonzero(self.words[place] == found)
                    seen.append(np.searchsorted(np.cumsum(counts), hits, "right") * len(self.words) + place[hits])
                owner, feature = np.divmod(np.unique(np.concatenate(seen)), len(self.words))
                sums = np.bincount(owner, self.weights[feature], last - first)
            out.append(1 / (1 + np.exp(-np.clip(sums + self.offset, -50, 50))))
        return np.concatenate(out)


def _list_features(batches):
    """The sorted distinct features of every text."""
    for batch in batches:
        owner, found = _features(batch["text"])
        bounds = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch["key"], batch["toxic"], lists], names=["key", "toxic", "features"])


def _telling_features(sample: DataFrame, n_toxic: int, n_unlabelled: int) -> np.ndarray:
    """Sorted hashes of the features that are clearly more frequent in toxic texts."""
    counts = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
    counts = counts.agg(F.count_if("toxic").alias("on_toxic"), F.count_if(~F.col("toxic")).alias("on_all"))
    usual = (F.col("on_all") + 1) / (n_unlabelled + 1)
    telling = (F.col("on_toxic") >= LEAST_TEXTS) & (F.col("on_toxic") / n_toxic - usual > LEAST_EXCESS * F.sqrt(usual / n_toxic))
    return np.sort(counts.where(telling).select("feature").toArrow()["feature"].to_numpy().view(np.uint64))


def _known_features(sample: DataFrame, words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """For unlabelled and for toxic texts: the text and the place in ``words`` of each feature, and the number of texts."""

    def places(batches):
        for batch in batches:
            features = batch["features"]
            found = features.flatten().to_numpy().view(np.uint64)
            known = np.isin(found, words)
            bounds = np.append(0, np.cumsum(known))[np.append(0, np.cumsum(features.value_lengths().to_numpy()))].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.searchsorted(words, found[known]).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["toxic"], lists], names=["key", "toxic", "places"])

    rows = sample.mapInArrow(places, "key long, toxic boolean, places array<int>").toArrow().sort_by("key")  # so that reruns add up in one order
    parts = []
    for toxic in (False, True):
        lists = rows.filter(pa.array(rows["toxic"].to_numpy() == toxic))["places"].combine_chunks()
        parts.append((np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy(), len(lists)))
    return parts


def fit_positive_unlabelled(words: np.ndarray, unlabelled: tuple, toxic: tuple, prior: float, steps: int = 1000, rate: float = 0.1) -> ToxicityModel:
    """Fit by Adam on the non-negative risk with the sigmoid loss.

    ``words`` are the features' hashes.  ``unlabelled`` and ``toxic`` each have the text and the place in ``words`` of
    every feature, and the number of texts.  ``prior`` is the share of toxic texts among the unlabelled.
    """
    parts = [toxic, unlabelled]
    theta = np.append(np.zeros(len(words)), -1.0)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)

    def risk(part, sign: int) -> tuple[float, np.ndarray]:
        """Mean of the loss 1 / (1 + exp(sign * output)), and its gradient."""
        owner, feature, n = part
        output = np.bincount(owner, theta[feature], n) + theta[-1]
        loss = 1 / (1 + np.exp(np.clip(sign * output, -50, 50)))
        slope = -sign * loss * (1 - loss) / n
        return loss.mean(), np.append(np.bincount(feature, slope[owner], len(words)), slope.sum())

    for step in range(1, steps + 1):
        missed, missed_slope = risk(parts[0], 1)
        on_toxic, toxic_slope = risk(parts[0], -1)
        on_all, all_slope = risk(parts[1], -1)
        negative = on_all - prior * on_toxic
        slope = all_slope - prior * toxic_slope
        slope = prior * missed_slope + slope if negative >= 0 else -slope
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(words, theta[:-1], float(theta[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 4000, most_unlabelled: int = 8000, seed: int = 5) -> ToxicityModel:
    """Fit on the texts of ``docs``; ``labels`` (doc_id, toxic) confirms some as toxic.

    The toxic share comes from all labels.  Of either kind the fit takes the first texts by a hash of
    doc_id, ``most_toxic`` and ``most_unlabelled``; equal texts of a kind count once.  Very long texts count whole.
    Labels that are null, or without a text, do not count; if labels of one doc_id differ, toxic wins.
    Without toxic texts, as in empty tables, every score is near 0.
    """
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic is not null")
    n, toxic = labels.agg(F.count(F.lit(1)), F.sum((F.col("toxic") == 1).cast("int"))).first()
    chance = F.xxhash64("doc_id", F.lit(seed))
    texts = docs.select("doc_id", "text").where("text is not null")
    confirmed = labels.where("toxic = 1").select("doc_id").orderBy(chance).limit(most_toxic)
    drawn = docs.select("doc_id").where("text is not null").orderBy(chance).limit(most_unlabelled)
    kinds = [texts.join(ids, "doc_id", "left_semi").select(F.xxhash64("text").alias("key"), F.lit(kind).alias("toxic"), "text") for ids, kind in ((confirmed, True), (drawn, False))]
    listed = kinds[0].union(kinds[1]).mapInArrow(_list_features, "key long, toxic boolean, features array<long>")
    sample, _ = store_table(listed.dropDuplicates(["key", "toxic"]), "toxicity-sample")  # copies would pass for support
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -10.0)
    words = _telling_features(sample, sizes[True], sizes[False])
    return fit_positive_unlabelled(words, *_known_features(sample, words), prior=(toxic or 0) / max(n, 1))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, between 0 and 1, to every row; a column of that name is replaced."""
    kept = docs.drop("toxicity")
    schema = kept.withColumn("toxicity", F.lit(0.0)).schema

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch["text"]))], names=[*batch.schema.names, "toxicity"])

    return kept.mapInArrow(run, schema)
