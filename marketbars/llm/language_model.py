"""Bigram language model whose counts lie in a log-frequency Bloom filter.

A log-frequency Bloom filter keeps, for every n-gram, one entry for each power of a base
that its count reaches.  A reader probes entry after entry until one is missing; the
number found is the count's order of magnitude.  Counts so take about two bytes for an
n-gram, whatever its length.

The n-grams of all training texts are counted by Spark.  Tasks then fill the filter's segments,
and the whole filter is broadcast.  It grows with the corpus up to a set size.  Beyond that, it
holds the n-grams from the least count on with which they fit; tokens with n-grams that it lacks
are joined with the counts of the rarer ones, so that every count takes part in the scores.

Scores by exact word counts need every word's count, which no bounded table holds.  Frequent
words, which make up most of any text, are broadcast; the others are joined with their counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.texts import chunks, mix, text_bytes, word_hashes
from marketbars.sources.stored import store_table

BASE, PROBES = 1.5, 8
SEGMENT_BYTES = 1 << 20  # of the filter; each is filled by one task
SCORED_BYTES = 2 << 20  # text scored at once, beside the filter that each task holds
_END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and before its first word
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


class LogCountFilter:
    """Counts of 64-bit keys, rounded down to powers of ``base``.

    An absent key is taken for present with a chance of about 2**-probes.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, base: float = BASE, probes: int = PROBES, size: int | None = None):
        self.base, self.probes, self.segments = base, probes, 1
        self.least = 0  # the level from which on keys are held; 0: all are
        levels = np.where(counts > 0, 1 + np.floor(np.log(np.maximum(counts, 1)) / math.log(base) + 1e-9), 0).astype(np.int64)
        self.size = size or max(64, int(levels.sum() * probes / math.log(2)))
        slots = np.zeros(self.size, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            keys, levels = keys[levels >= level], levels[levels >= level]
            start, place, step = self._slots(keys, level)
            for _ in range(probes):
                slots[self._slot(start, place)] = True
                place = place + step & _LOW
        self.bits = np.packbits(slots)

    @classmethod
    def joined(cls, segments: list[bytes]) -> LogCountFilter:
        """One filter of segments of equal size; the upper half of a key picks its segment."""
        whole = cls(np.zeros(0, np.uint64), np.zeros(0, np.int64), size=8 * len(segments[0]))
        whole.bits, whole.segments = np.frombuffer(b"".join(segments), np.uint8), len(segments)
        return whole

    def _slots(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each key the start of its segment, the place of its first probe and the way to the next one."""
        segment = (keys >> np.uint64(32)) * np.uint64(self.segments) >> np.uint64(32)
        spread = mix(keys ^ np.uint64(level))
        return segment * np.uint64(self.size), spread & _LOW, spread >> np.uint64(32) | np.uint64(1)

    def _slot(self, start: np.ndarray, place: np.ndarray) -> np.ndarray:
        return start + (place * np.uint64(self.size) >> np.uint64(32))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """How many entries of each key the filter holds, found by probing one after the other."""
        out = np.zeros(len(keys), np.uint8)
        live, level = np.arange(len(keys)), 1
        while len(live):
            start, place, step = self._slots(keys[live], level)
            for _ in range(self.probes):
                slot = self._slot(start, place).view(np.int64)  # numpy looks up signed places faster
                found = (self.bits.take(slot >> 3) << (slot & 7).astype(np.uint8) & 128).astype(bool)
                if not found.all():
                    live, start, place, step = live[found], start[found], place[found], step[found]
                place += step
                place &= _LOW
            out[live] = level
            level += 1
        return out


def level_count(levels: np.ndarray, base: float = BASE) -> np.ndarray:
    """The middle of the counts that have so many entries; 0 for none."""
    least = lambda level: np.ceil(base**level - 1e-6)
    levels = levels.astype(float)
    return np.where(levels > 0, (least(levels - 1) + least(levels) - 1) / 2, 0.0)


def _count_of(level: Column) -> Column:
    """What ``level_count`` gives for a level above 0."""
    least = lambda n: F.ceil(F.pow(F.lit(BASE), n) - 1e-6)
    return (least(level - 1) + least(level) - 1) / 2


def _level(count: str) -> Column:
    """How many entries a count above 0 has, as ``LogCountFilter`` gives it."""
    return (1 + F.floor(F.log(count) / math.log(BASE) + 1e-9)).cast("int")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and text ends of all texts, the bigram that ends at each, and the tokens of each text."""
    words, counts = word_hashes(texts)
    tokens = np.insert(words, np.cumsum(counts), _END)
    return tokens, mix(np.append(_END, tokens[:-1])[: len(tokens)] * _FACTOR + tokens), counts + 1


def _counts(texts: pa.Array, learn: np.ndarray) -> pa.RecordBatch:
    """Distinct n-grams of some texts: how often they are in those to ``learn`` from, and words also in all."""
    words, bigrams, counts = _tokens(texts)
    learn = np.repeat(learn, counts)
    pairs, seen = np.unique(bigrams[learn], return_counts=True)
    del bigrams  # arrays of this size decide how much memory a task takes
    keys, place = np.unique(words, return_inverse=True)
    columns = np.append(keys, pairs).view(np.int64), np.append(np.bincount(place, learn, len(keys)).astype(np.int64), seen), np.append(np.bincount(place, minlength=len(keys)), seen * 0)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "seen", "used"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_counts`` of a limited amount of text at a time."""
    for batch in batches:
        learn = batch["learn"].to_numpy(zero_copy_only=False)
        for first, last in chunks(text_bytes(batch["text"])[1]):
            yield _counts(batch["text"].slice(first, last - first), learn[first:last])


def _least_level(levels: DataFrame, room: int) -> tuple[int, int]:
    """The least ``level`` from which on the sum of ``entries`` is at most ``room`` (0: all levels), and that sum."""
    least, total = 256, 0
    for row in levels.groupBy("level").agg(F.sum("entries").alias("entries")).orderBy(F.desc("level")).collect():
        if total + row.entries > room:
            return least, total
        least, total = row.level, total + row.entries
    return 0, total


def fill_filter(grams: DataFrame, filter_bytes: int) -> LogCountFilter:
    """A filter of at most ``filter_bytes`` with the counts ``seen`` of ``key``, from the least count that fits."""
    slots = 8 * SEGMENT_BYTES
    grams = grams.where("seen > 0").select("key", "seen", _level("seen").alias("level"))
    most = max(1, filter_bytes // SEGMENT_BYTES)
    least, entries = _least_level(grams.withColumn("entries", F.col("level")), int(most * slots * math.log(2) / PROBES))
    segments = min(most, int(entries * PROBES / math.log(2)) // slots + 1)

    def fill(table: pa.Table) -> pa.Table:
        made = LogCountFilter(table["key"].to_numpy().view(np.uint64), table["seen"].to_numpy(), size=slots)
        return pa.table({"segment": table["segment"][:1], "bits": pa.array([made.bits.tobytes()])})

    placed = grams.where(F.col("level") >= least).select(F.shiftright(F.shiftrightunsigned("key", 32) * segments, 32).alias("segment"), "key", "seen")
    filled = placed.groupBy("segment").applyInArrow(fill, "segment long, bits binary").toArrow()  # at most filter_bytes
    bits = dict(zip(filled["segment"].to_pylist(), filled["bits"].to_pylist(), strict=True))
    whole = LogCountFilter.joined([bits.get(i, bytes(SEGMENT_BYTES)) for i in range(segments)])
    whole.least = least
    return whole


OPEN = pa.struct([("key", pa.int64()), ("place", pa.int32()), ("kind", pa.int8()), ("before", pa.float64()), ("word", pa.float64()), ("pair", pa.float64())])
SCORED = "doc_id long, learn boolean, n_tokens long, n_known long, base_part double, score double, rare array<long>, " \
    "open array<struct<key long, place int, kind byte, before double, word double, pair double>>"  # fmt: skip


def _open(keys: list[np.ndarray], counts: list[np.ndarray], firsts: np.ndarray) -> pa.Array:
    """For each text the n-grams without a count: their key, the token's place, the kind of n-gram and the token's counts."""
    place, kind = np.nonzero(np.stack(counts, 1) == 0)
    ends = np.append(np.searchsorted(place, firsts), len(place)).astype(np.int32)
    columns = [np.stack(keys, 1)[place, kind].view(np.int64), place.astype(np.int32), kind.astype(np.int8), *[c[place].astype(float) for c in counts]]
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(OPEN)))


def _open_scores(scored: DataFrame, rest: DataFrame, weight: float, total: int) -> DataFrame:
    """For each ``row`` the score ``open_score`` of its open tokens, whose missing counts come from ``rest``."""
    asked = scored.select("row", F.inline("open")).join(rest.select("key", _count_of(F.col("level")).alias("found")), "key", "left")
    found = [F.max(F.when(F.col("kind") == i, F.coalesce("found", F.lit(0.0))).otherwise(F.col(c))).alias(c) for i, c in enumerate(("before", "word", "pair"))]
    share = F.when(F.col("before") > 0, weight).otherwise(0.0)
    chance = share * F.least(F.col("pair") / F.greatest("before", F.lit(1.0)), F.lit(1.0)) + (1 - share) * (F.col("word") + 1) / total
    return asked.repartition("row").groupBy("row", "place").agg(*found).groupBy("row").agg(F.sum(F.log10(chance)).alias("open_score"))


def _score(batch: pa.RecordBatch, counts: LogCountFilter, words: np.ndarray, seen: np.ndarray, held: np.ndarray, weight: float, total: int) -> pa.RecordBatch:
    """Scores by the model, those parts of the base scores that frequent ``words`` give, and all rarer words.

    ``held`` are the levels of the frequent words in the filter, which would take the most probes.
    """
    tokens, bigrams, sizes = _tokens(batch["text"])
    firsts = np.cumsum(sizes) - sizes
    add = lambda x: np.add.reduceat(x, firsts)

    keys, place = np.unique(tokens, return_inverse=True)
    at = np.minimum(np.searchsorted(words, keys), max(len(words) - 1, 0))
    frequent = words[at] == keys if len(words) else np.zeros(len(keys), bool)
    exact = (np.where(frequent, seen[at], 0) if len(words) else np.zeros(len(keys), np.int64))[place]
    rare = ~frequent[place]
    levels = np.zeros(len(keys), np.uint8)
    levels[frequent], levels[~frequent] = held[at[frequent]], counts.levels(keys[~frequent])
    word = level_count(levels)[place]

    before = np.append(0, word[:-1])
    before[firsts] = word[-1]  # a text's first word follows an end
    keys, place = np.unique(bigrams, return_inverse=True)
    pair = level_count(counts.levels(keys))[place]
    if counts.least == 2:  # the filter lacks only n-grams seen once, as each of a training text is at least
        own = np.repeat(batch["learn"].to_numpy(zero_copy_only=False), sizes)
        word, before, pair = np.maximum(word, own), np.maximum(before, own), np.maximum(pair, own)
    settled = (before > 0) & (word > 0) & (pair > 0) | (counts.least == 0)
    asked = [x[~settled] for x in (np.append(_END, tokens[:-1]), tokens, bigrams, before, word, pair)]
    share = np.where(before > 0, weight, 0)
    chance = share * np.minimum(pair / np.maximum(before, 1), 1) + (1 - share) * (word + 1) / total
    return pa.RecordBatch.from_arrays([
        batch["doc_id"], batch["learn"], pa.array(sizes, pa.int64()), pa.array(add((exact > 0).astype(np.int64))), pa.array(add(np.log10(exact + 1.0))), pa.array(add(np.where(settled, np.log10(chance), 0))),
        pa.ListArray.from_arrays(np.append(0, np.cumsum(add(rare.astype(np.int64)))).astype(np.int32), pa.array(tokens[rare].view(np.int64))),
        _open(asked[:3], asked[3:], np.append(0, np.cumsum(~settled))[firsts]),
    ], names=["doc_id", "learn", "n_tokens", "n_known", "base_part", "score", "rare", "open"])


def score_documents(docs: DataFrame, learn: Column, weight: float = 0.2, filter_bytes: int = 64 << 20, frequent_words: int = 1 << 20) -> DataFrame:
    """Learn n-gram counts from the documents where ``learn`` holds, and score all documents.

    ``learn`` is a Boolean column expression; null counts as false.  A word's probability is
    ``weight`` times its share among the followers of the word before, plus the rest times its
    smoothed share among all words.  A text's end is scored as a word.  ``filter_bytes`` bounds the
    filter that is broadcast, and ``frequent_words`` the exact word counts sent along with it; neither
    leaves out a count.

    Returns for each row ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts alone)
    and ``score`` (by the model).  Null and empty texts have their end as the only token; rows
    that repeat a doc_id are scored each by itself; other columns are ignored.  A text is held
    whole by one task, with some hundred bytes for each of its characters at most.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    grams = rows.select("text", "learn").mapInArrow(_count, "key long, seen long, used long")
    grams, _ = store_table(grams.groupBy("key").agg(F.sum("seen").alias("seen"), F.sum("used").alias("used")), "n-grams")
    counts = fill_filter(grams, filter_bytes)

    words = grams.where("used > 0").withColumn("level", _level("used"))
    n, kinds = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.col("seen") > 0)).first()
    least, _ = _least_level(words.withColumn("entries", F.lit(1)), frequent_words)
    known = words.where(F.col("level") >= least).select("key", "seen").toArrow()  # at most frequent_words rows
    keys, seen = known["key"].to_numpy().view(np.uint64), known["seen"].to_numpy()
    order = np.argsort(keys)
    keys, seen = keys[order], seen[order]
    model = spark.sparkContext.broadcast((counts, keys, seen, counts.levels(keys)))
    total = n + kinds + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in chunks(text_bytes(batch["text"])[1], SCORED_BYTES):
                yield _score(batch.slice(first, last - first), *model.value, weight, total)

    scored = rows.mapInArrow(score, SCORED).withColumn("row", F.monotonically_increasing_id())
    scored, _ = store_table(scored, "language-model-scores")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words.where(F.col("level") < least).select("key", "seen"), "key")
    rare = rare.groupBy("row").agg(F.count_if(F.col("seen") > 0).alias("more_known"), F.sum(F.log10(F.col("seen") + 1)).alias("more"))
    parts, score = scored.join(rare, "row", "left"), F.col("score")
    if counts.least:
        rest = grams.where("seen > 0").select("key", _level("seen").alias("level")).where(F.col("level") < counts.least)
        parts = parts.join(_open_scores(scored, rest, weight, total), "row", "left")
        score += F.coalesce("open_score", F.lit(0.0))
    return parts.select(
        "doc_id", "learn", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base_part") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * math.log10(total)).alias("base_score"), score.alias("score"),
    )
