"""What each of several text filters removes, in every order in which they can be applied.

A document fails some set of filters, so all documents fall into one of ``2**n`` cells, counted in
Spark.  What survives a set of filters is the sum of the cells that fail none of them.  A walk through
all sets in Gray-code order switches one filter at a time: each cell keeps the number of active filters
that it fails, and the running survivors change only by cells whose number leaves or reaches 0.
Every step of every order is then the difference of two stored states.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.sources.stored import store_table

COUNTS = ("documents", "good", "toxic")


def quality_failures(text: Column) -> dict[str, Column]:
    """Failure conditions of a text; its words are runs of characters other than white space.

    ``short``: under 200 words.  ``repetitive``: less than half of the words are distinct.
    ``capitals``: more than 2 of 100 characters are A to Z.  ``symbols``: one of ``#$%&*|`` occurs.
    """
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "short": F.size(words) < 200,
        "repetitive": F.size(F.array_distinct(words)).cast("long") * 100 < F.size(words).cast("long") * 50,
        "capitals": capitals.cast("long") * 100 > F.length(text).cast("long") * 2,
        "symbols": text.rlike("[#$%&*|]"),
    }


def with_copies(docs: DataFrame, digest: str, name: str) -> DataFrame:
    """Add ``name``: whether a row with a smaller ``doc_id`` has the same ``digest``.

    Only the smallest doc_id of each digest is gathered, so a text with very many copies is no hot key.
    """
    first = docs.groupBy(digest).agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    joined = docs.join(first, [digest, "doc_id"], "left")
    return joined.withColumn(name, F.col("first").isNull() & F.col("doc_id").isNotNull()).drop("first")


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left after each set of filters, from the counts of cells (last axis but one: failed sets as bits)."""
    n = cells.shape[-2]
    failed = np.arange(n)
    active = np.zeros(n, np.int64)
    left = cells.sum(-2)
    out = np.empty_like(cells)
    out[..., 0, :] = left
    state = 0
    for i in range(1, n):
        switched = i & -i
        state ^= switched
        hit = (failed & switched) > 0
        before = active.copy()
        active[hit] += 1 if state & switched else -1
        left = left - cells[..., (before == 0) & (active > 0), :].sum(-2) + cells[..., (before > 0) & (active == 0), :].sum(-2)
        out[..., state, :] = left
    return out


def order_steps(left: np.ndarray, letters: str) -> pd.DataFrame:
    """All steps of all orders from the survivors of one part (sets by counts)."""
    n, every = len(letters), len(left) - 1
    lost = {(s, i): left[s] - left[s | 1 << i] for s in range(every + 1) for i in range(n) if not s >> i & 1}
    shares = [sum(math.factorial(s.bit_count()) * math.factorial(n - 1 - s.bit_count()) * int(d[0]) for (s, j), d in lost.items() if j == i) for i in range(n)]
    rows = []
    for order in itertools.permutations(range(n)):
        applied = 0
        for step, i in enumerate(order, 1):
            removed, good, toxic = lost[applied, i].tolist()
            failing = int(lost[0, i][0])
            applied |= 1 << i
            alone = int(lost[every ^ 1 << i, i][0])
            rows.append(("".join(letters[k] for k in order), step, int(left[applied][0]), removed, failing - removed, alone, good, toxic, shares[i]))
    return pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])


def audit_filters(docs: DataFrame, filters: Sequence[str], part: str = "part") -> DataFrame:
    """Effect of each filter at each step of each order of ``filters``, for every value of ``part``.

    ``docs`` has a boolean column for each filter (true: the document fails it; null counts as
    false), and ``good`` and ``toxic``, which mark documents whose loss is counted by itself.  In
    ``filter_order`` the filters are the letters A, B, C and so on.  ``kept`` documents are left after the step
    and ``removed`` ones go in it; ``redundant`` ones fail its filter but went earlier; ``unique_fails``
    fail no other filter; ``shapley`` is what the filter removes in all orders together.

    Memory and the work after the count depend on the number of filters alone, and the result has
    ``n * n!`` rows for each part, so this suits up to about seven filters.  No documents give no rows.
    """
    letters = "".join(chr(ord("A") + i) for i in range(len(filters)))
    failed = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    sums = [F.count(F.lit(1)).alias("documents"), *(F.count(F.when(F.col(c), 1)).alias(c) for c in COUNTS[1:])]
    cells = docs.groupBy(F.col(part).alias("part"), failed.alias("failed")).agg(*sums)
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("cells"))

    def steps(batches):
        for batch in batches:
            for name, found in zip(batch["part"], batch["cells"], strict=True):
                counts = np.zeros((1 << len(letters), len(COUNTS)), np.int64)
                for cell in found:
                    counts[cell["failed"]] = [cell[c] for c in COUNTS]
                out = order_steps(survivors(counts), letters)
                out.insert(0, "part", name)
                yield out

    longs = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return parts.mapInPandas(steps, f"part string, filter_order string, step int, {longs}")


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_filters`` over the ``quality_failures`` (A to D) and copies (E) of documents, for each source.

    ``labels`` marks documents as good (quality 1) or toxic (toxic 1); a document may have none.  E fails if a
    document with a smaller doc_id has the same text.  A null text or source counts as empty.  Texts are read
    once and whole, and only their digests move between tasks.
    """
    text = F.coalesce("text", F.lit(""))
    failures = quality_failures(text)
    marked = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), *(c.alias(name) for name, c in failures.items())
    )
    marked, _ = store_table(marked, "filter-failures")
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(with_copies(marked, "digest", "copy").join(known, "doc_id", "left"), [*failures, "copy"])
