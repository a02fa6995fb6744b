"""Mix sources of documents to target weights by weighted sampling without replacement.

Every document gets a random key, exponential with its quality as the rate, and a source
gives its documents in ascending order of the keys until its budget of words is used up.  A
source whose budget exceeds its size first gives all documents once for every full epoch.

No source is sorted as a whole: words are summed by source and range of keys, the sums find
the range in which a budget ends, and only that range is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.sources.stored import store_table

ROWS_PER_RANGE = 5000


def words(text: Column) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def plain_share(text: Column) -> Column:
    """A text's quality from 1 to 4: the more of it is letters and spaces, the higher."""
    kept = F.length(F.regexp_replace(text, r"[^\p{L} ]++", ""))
    return F.coalesce(1 + 3 * kept / F.nullif(F.length(text), F.lit(0)), F.lit(1.0))


def measured(docs: DataFrame, quality: Column | None = None, seed: int = 17) -> DataFrame:
    """Add ``size`` (words) and ``key`` to documents.

    ``quality``, 1 or more, is the document's weight in the draw.  The key depends on doc_id,
    quality and seed alone, so that reruns agree; rows with one doc_id are drawn together.
    Columns named ``size`` and ``key`` are replaced.
    """
    quality = plain_share(F.col("text")) if quality is None else quality
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    # 1 - exp(-e) for the exponential variable e = -ln(u) / quality: the same order, within 0 and 1.
    return docs.withColumns({"size": words(F.col("text")), "key": 1 - F.pow(uniform, 1 / quality)})


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """Share ``total`` times all words among sources by weight, none above ``most`` times its size.

    ``sizes`` has a row for each ``source`` with its ``source_size``.  Weights go to the sources in
    code-point order, null last, and repeat.  What a source cannot take is shared again by
    weight, which ends with one level that holds for all sources below their limit.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights))
    limit = F.col("source_size") * float(most)
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) * float(total) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    leveled = sizes.withColumn("weight", weight).withColumn("level", level)
    own = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(whole)
    return leveled.withColumn("own", own).select("source", "source_size", F.least(limit, F.coalesce(F.col("own") * F.col("weight"), limit)).alias("target"))


def mixing_plan(rows: DataFrame, n_rows: int, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row for each source: ``source_size``, ``target``, full ``epochs``, and the last (key, doc_id) drawn once more.

    ``rows`` has doc_id, source, size and key.  The last document drawn is the one with which the
    source comes nearest to its target.
    """
    ranges = n_rows // ROWS_PER_RANGE + 1
    rows = rows.select("source", "doc_id", "size", "key", F.floor(F.col("key") * ranges).alias("range"))
    sums, _ = store_table(rows.groupBy("source", "range").agg(F.sum("size").alias("words")), "mixture-ranges")
    sizes = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, total, most)
    targets = targets.withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("int"))
    targets, _ = store_table(targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mixture-targets")

    up_to = Window.partitionBy("source").orderBy("range")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    summed = sums.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
    ends = summed.join(targets.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s"))).where("before <= rest and rest < before + words")
    ends = ends.select("s", F.col("range").alias("r"), (F.col("rest") - F.col("before")).alias("left"))
    last = rows.join(ends, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    drawn = Window.partitionBy("s").orderBy("key", "doc_id", "size")
    last = last.withColumn("sum", F.sum("size").over(drawn.rowsBetween(Window.unboundedPreceding, 0))).groupBy("s").agg(
        F.max(F.when(F.col("sum") - F.col("size") / 2 <= F.col("left"), F.struct("key", "doc_id"))).alias("last"), F.first("r").alias("r")
    )
    # No document of the range fits: the draw ends where the range begins.
    last = last.select("s", F.coalesce("last", F.struct((F.col("r") / ranges).alias("key"), F.lit(None).cast("long").alias("doc_id"))).alias("last"))
    joined = targets.join(last, F.col("source").eqNullSafe(F.col("s")), "left")
    # Stored, its size is known, and Spark can send it to the documents instead of moving them.
    return store_table(joined.select("source", "source_size", "target", "epochs", "last"), "mixture-plan")[0]


def draw(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (times the mix takes the document) to measured documents."""
    plan = plan.select(F.col("source").alias("_source"), "source_size", "target", "epochs", "last")
    more = F.coalesce(F.struct("key", F.col("doc_id").cast("long").alias("doc_id")) <= F.col("last"), F.lit(False)).cast("int")
    joined = rows.drop("source_size", "target", "copies", "epochs", "last").join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("copies", F.col("epochs") + more).drop("_source", "epochs", "last")


def mix(docs: DataFrame, **shares) -> DataFrame:
    """The documents of the mix: each row as many times as it is drawn, with the columns of ``docs``.

    ``shares`` go to ``mixing_plan``.  Documents without words are drawn with their neighbours in the order of keys.
    """
    rows, n = store_table(measured(docs).select("doc_id", "source", "size", "key"), "mixture-sizes")
    drawn = draw(measured(docs), mixing_plan(rows, n, **shares))
    return drawn.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)
