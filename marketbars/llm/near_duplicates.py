"""Groups of documents whose sets of five-word shingles are nearly the same.

Each document gets a sketch by one-permutation hashing: its shingle hashes fall into bins, and the
least of each bin is kept; an empty bin borrows from one that chance picks (optimal
densification), so that two sketches agree in a bin with the probability of the sets'
similarity.  Bands of bins are bucket keys.

Documents with equal sets are one from the start.  Each bucket first forms a star: its member with
the most company is the centre, and every document is compared with the centre it shares most
buckets with.  That joins groups of copies with as many pairs as documents.  Where a bucket then
still holds several groups, its members outside the largest one are compared with all others in
tiles: first by sketches, then, for documents that resemble another of their tile, by full sets.  A
tile returns the links that join groups, not its pairs.

A passage that many different documents share fills buckets with members that are not alike.  The
members of such crowded buckets are dealt anew, by their rarest shingles: of two similar sets, the
rarest quarters have a shingle in common, while a shared passage is among the frequent ones.

So no pair of a bucket is left out unless both documents are in one group already, every link is
confirmed on the full sets, and links are followed to the smallest id of each group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.texts import chunks, mix, run_hashes, text_bytes, word_hashes
from marketbars.sources.stored import store_table

SHINGLE = 5
BANDS, ROWS = 32, 4  # a pair with similarity 0.75 shares no band with a chance of 5 in a million
BINS = BANDS * ROWS
SIMILAR = 75  # per cent
#: Bins in which two sketches must agree; similar sets agree in fewer once in ten million.
LEAST_ALIKE = BINS * SIMILAR / 100 - 5.3 * (BINS * SIMILAR / 100 * (1 - SIMILAR / 100)) ** 0.5
TILE = 512  # members of a bucket on either side of a tile
SKETCHES, TEXTS = 8192, 512  # rows of small tiles that are compared in one call
CROWD = TILE  # members outside the largest group from which on a bucket is dealt anew
CELLS = 1 << 22  # cells in which shingles are counted to tell rare from frequent ones
PLACES = 8192  # places that shingles are dealt to when shared ones are counted roughly
SPOKES = 500  # pairs of one centre that are confirmed together


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one after the other, and their number for each text.

    A text with fewer than five words has them all as its one shingle; one without words has none.
    """
    words, counts = word_hashes(column)
    starts = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - SHINGLE + 1, 0))
    first = np.cumsum(np.maximum(counts - SHINGLE + 1, 0)) - np.maximum(counts - SHINGLE + 1, 0)
    hashes = run_hashes(words, SHINGLE)[starts[owner] + np.arange(len(owner)) - first[owner]] if len(owner) else np.zeros(0, np.uint64)
    for length in range(1, SHINGLE):
        short = np.flatnonzero(counts == length)
        if len(short):
            owner = np.append(owner, short)
            hashes = np.append(hashes, run_hashes(words, length)[starts[short]])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[fresh], np.bincount(owner[fresh], minlength=len(counts))


def bin_minima(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` values for every set; sets must be sorted, and empty ones give zeros."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = owner * BINS + ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else np.zeros(0, np.int64)
    out, full = np.zeros(len(sizes) * BINS, np.uint64), np.zeros(len(sizes) * BINS, bool)
    out[place[first]], full[place[first]] = hashes[first], True
    empty = np.flatnonzero(~full & np.repeat(sizes > 0, BINS))
    attempt = 0
    while len(empty):
        attempt += 1
        other = mix(np.uint64(attempt << 16) + (empty % BINS).astype(np.uint64)) % np.uint64(BINS)
        source = empty - empty % BINS + other.astype(np.int64)
        found = full[source]
        out[empty[found]] = out[source[found]]
        empty = empty[~found]
    return out.reshape(-1, BINS)


SKETCH = "doc_id long, n_shingles long, same binary, bands array<long>, sketch binary"


def _sketch(batches):
    for batch in batches:
        offsets = text_bytes(batch["text"])[1]
        for first, last in chunks(offsets):
            hashes, sizes = shingle_sets(batch["text"].slice(first, last - first))
            minima = bin_minima(hashes, sizes)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sizes), BANDS))
            for row in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, row::ROWS])
            bounds = np.append(0, np.cumsum(sizes))
            sums = np.stack([np.diff(np.append(np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64))[bounds]) for salt in (1, 2)], axis=1)
            text = [x.tobytes() for x in np.ascontiguousarray((minima & np.uint64(0xFF)).astype(np.uint8))]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(first, last - first).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array([x.tobytes() for x in sums], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS, pa.array(keys.ravel().view(np.int64))), pa.array(text, pa.binary()),
            ], names=["doc_id", "n_shingles", "same", "bands", "sketch"])


def _alike(batches):
    """Drop pairs whose sketches agree in too few bins."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BINS) for c in ("sketch_a", "sketch_b"))
        yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= LEAST_ALIKE))


def _tiles(table: pa.Table):
    """Rows of each tile in a table sorted by ``tile`` and ``asks``: first the documents asked, then those that ask."""
    tiles, asks = table["tile"].to_numpy(), table["asks"].to_numpy().astype(bool)
    bounds = np.flatnonzero(np.concatenate([[True], tiles[1:] != tiles[:-1], [True]]))
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        middle = first + int(np.count_nonzero(~asks[first:last]))
        yield np.arange(first, middle), np.arange(middle, last)


def _may_link(table: pa.Table):
    """A test of rows against one row: not in one group yet, and not asked by both sides."""
    ids, groups, largest = (table[c].to_numpy() for c in ("id", "group", "largest"))
    return lambda rows, one: (groups[rows] != groups[one]) & (largest[rows].astype(bool) | (ids[rows] > ids[one]))


def _resembling(table: pa.Table) -> pa.Table:
    """The rows that have a partner with an alike sketch in their tile."""
    table = table.sort_by([("tile", "ascending"), ("asks", "ascending")])
    may_link, sizes = _may_link(table), table["n"].to_numpy()
    drawn = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, BINS)
    keep = np.zeros(len(table), bool)
    for asked, asking in _tiles(table):
        for one in asking:
            near = asked[may_link(asked, one)]
            near = near[np.minimum(sizes[near], sizes[one]) * 100 >= np.maximum(sizes[near], sizes[one]) * SIMILAR]
            near = near[np.count_nonzero(drawn[near] == drawn[one], axis=1) >= LEAST_ALIKE]
            keep[near] = True
            keep[one] |= len(near) > 0
    return table.drop_columns(["sketch", "n", "call"]).filter(pa.array(keep))


def _joining_links(table: pa.Table) -> pa.Table:
    """Links between documents of each tile, as many as join their groups."""
    table = table.sort_by([("tile", "ascending"), ("asks", "ascending")])
    may_link, ids, groups = _may_link(table), table["id"].to_numpy(), table["group"].to_numpy()
    hashes, sizes = shingle_sets(table["text"].combine_chunks())
    ends = np.cumsum(sizes)
    own = [hashes[end - size : end] for end, size in zip(ends, sizes, strict=True)]
    joined: dict[int, int] = {}

    def group(row):
        at = groups[row]
        while at in joined:
            at = joined[at]
        return at

    links = []
    for asked, asking in _tiles(table):
        marks = np.zeros((len(asked) + len(asking), PLACES), np.float32)
        for mark, row in zip(marks, [*asked, *asking], strict=True):
            mark[(own[row] % np.uint64(PLACES)).astype(np.int64)] = 1
        hidden = sizes[np.append(asked, asking)] - marks.sum(axis=1)  # shingles that fell on a place already taken
        shared = marks[len(asked) :] @ marks[: len(asked)].T
        for one, common, unseen in zip(asking, shared, hidden[len(asked) :], strict=True):
            # No more shingles can be shared than places, and those hidden in either set.
            most = common + np.minimum(hidden[: len(asked)], unseen)
            for other in asked[((100 + SIMILAR) * most >= SIMILAR * (sizes[asked] + sizes[one])) & may_link(asked, one)]:
                if group(one) != group(other):
                    both = len(np.intersect1d(own[one], own[other], assume_unique=True))
                    if 100 * both >= SIMILAR * (sizes[one] + sizes[other] - both):
                        links.append((ids[one], ids[other]))
                        joined[group(one)] = group(other)
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})


def _confirm(table: pa.Table) -> pa.Table:
    """Links of one centre: pairs whose shared shingles are at least 75 per cent of all of theirs."""
    centre = table["a"][0].as_py()
    hashes, sizes = shingle_sets(table["text"].combine_chunks())
    ids = table["b"].to_numpy()
    ends = np.cumsum(sizes)
    own = int(np.flatnonzero(ids == centre)[0])
    shared = np.diff(np.append(0, np.cumsum(np.isin(hashes, hashes[ends[own] - sizes[own] : ends[own]])))[np.append(0, ends)])
    linked = (100 * shared >= SIMILAR * (sizes + sizes[own] - shared)) & (ids != centre)
    return pa.table({"a": pa.array(np.full(linked.sum(), centre), pa.int64()), "b": pa.array(ids[linked], pa.int64())})


def least_reachable(links: DataFrame) -> DataFrame:
    """For every id in links (``a``, ``b``), the smallest id it is connected with, as ``id`` and ``least``.

    In each round every id takes the least id among those its neighbours know, and then the least that
    this one knows, so that long chains halve.  The table is written anew in each round.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct()
    both, _ = store_table(both, "links")
    known, _ = store_table(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("least")), "groups")
    while True:
        heard = both.join(known, F.col("b") == F.col("id")).groupBy("a").agg(F.min("least").alias("heard"))
        near = known.join(heard, F.col("id") == F.col("a")).select("id", F.col("least").alias("old"), F.least("least", "heard").alias("near"))
        further = known.select(F.col("id").alias("near"), F.col("least").alias("far"))
        new = near.join(further, "near", "left").select("id", F.least("near", "far").alias("least"), "old")
        new, _ = store_table(new, "groups")
        if new.where("least < old").isEmpty():
            return new.select("id", "least")
        known = new.select("id", "least")


def _star_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Every document with the bucket centre that it shares most buckets with, if their sketches are alike."""
    weights = members.groupBy("id").agg(F.sum("company").alias("weight"))
    members = members.join(weights, "id")
    centres = members.groupBy("key").agg(F.max(F.struct("weight", "id", "n")).alias("centre"))
    pairs = members.join(centres, "key").where((F.col("id") != F.col("centre.id")) & _sizes_fit("n", "centre.n"))
    pairs = pairs.groupBy(F.col("id").alias("b"), F.col("centre.id").alias("a")).agg(F.count(F.lit(1)).alias("buckets"))
    pairs = pairs.groupBy("b").agg(F.max(F.struct("buckets", "a")).alias("best")).select("b", "best.a")
    pairs = pairs.join(sets.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
    pairs = pairs.join(sets.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
    return pairs.select("a", "b", "sketch_a", "sketch_b").mapInArrow(_alike, "a long, b long")


def _sizes_fit(one: str, other: str) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return F.least(one, other) * 100 >= F.greatest(one, other) * SIMILAR


def _shingle_cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(CELLS - 1)).astype(np.int64)


def _count_cells(batches):
    """How many shingles of the texts fall into each cell."""
    counts = np.zeros(CELLS, np.int64)
    for batch in batches:
        for first, last in chunks(text_bytes(batch["text"])[1]):
            np.add.at(counts, _shingle_cells(shingle_sets(batch["text"].slice(first, last - first))[0]), 1)
    used = np.flatnonzero(counts)
    for first in range(0, len(used), 1 << 16):
        part = used[first : first + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(counts[part])], names=["cell", "seen"])


def rarest_shingles(column: pa.Array, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every text, so many of its rarest shingles that two similar sets have one in common.

    ``levels`` has the frequency of each cell.  Returns the text and the hash of each shingle, and the set size of each text.
    """
    hashes, sizes = shingle_sets(column)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, levels[_shingle_cells(hashes)], owner))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # Similar sets share at least SIMILAR per cent of either, so one of the shingles up to here is shared.
    rare = place <= (sizes - (sizes * SIMILAR + 99) // 100)[owner]
    return owner[rare], hashes[order][rare], sizes


def _dealt_by_rarest(docs: DataFrame, crowded: DataFrame) -> DataFrame:
    """``key``, ``id`` and ``n`` for the rarest shingles of the documents whose ``id`` is in ``crowded``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(crowded.hint("merge"), "id", "left_semi")
    cells = texts.select("text").mapInArrow(_count_cells, "cell int, seen long").groupBy("cell").agg(F.sum("seen").alias("seen"))
    # At most CELLS rows of five bytes, however many documents there are.
    cells = cells.select("cell", F.floor(4 * F.log2("seen")).cast("short").alias("level")).toArrow()
    levels = np.zeros(CELLS, np.uint8)
    levels[cells["cell"].to_numpy()] = cells["level"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def deal(batches):
        for batch in batches:
            for first, last in chunks(text_bytes(batch["text"])[1]):
                owner, keys, sizes = rarest_shingles(batch["text"].slice(first, last - first), shared.value)
                ids = batch["id"].slice(first, last - first).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[owner]), pa.array(sizes[owner], pa.int64())], names=["key", "id", "n"])

    return texts.mapInArrow(deal, "key long, id long, n long")


def _mixed_buckets(placed: DataFrame) -> DataFrame:
    """Buckets with members of several groups: ``key``, the largest group as ``top``, members of it and of ``all``.

    Of buckets with the same members, only one is returned.
    """
    same = F.xxhash64("id")
    halves = F.sum(same.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"), F.sum(F.shiftrightunsigned(same, 32)).alias("high")
    counts = placed.groupBy("key", "group").agg(F.count(F.lit(1)).alias("members"), *halves)
    buckets = counts.groupBy("key").agg(
        F.max(F.struct("members", "group")).alias("top"), F.sum("members").alias("all"), F.count(F.lit(1)).alias("groups"), F.sum("low").alias("low"), F.sum("high").alias("high")
    )
    one = buckets.where("groups > 1").groupBy("all", "low", "high").agg(F.min(F.struct("key", "top")).alias("b"))
    return one.select("b.key", F.col("b.top.group").alias("top"), F.col("b.top.members").alias("largest"), "all")


def _links_between_groups(docs: DataFrame, members: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links that join groups which share a bucket."""
    sets = sets.join(groups, "id", "left").select("id", "sketch", F.coalesce("least", "id").alias("group"))
    placed = members.select("key", "id", "n").join(sets.select("id", "group"), "id")
    mixed, _ = store_table(_mixed_buckets(placed), "mixed-buckets")
    is_crowded = F.col("all") - F.col("largest") > CROWD
    crowded = placed.join(mixed.where(is_crowded).select("key"), "key", "left_semi").select("id").distinct()
    crowded, n = store_table(crowded, "crowded")
    if n:
        dealt, _ = store_table(_dealt_by_rarest(docs, crowded).join(sets.select("id", "group"), "id").select("key", "id", "n", "group"), "rarest-shingles")
        mixed, _ = store_table(mixed.where(~is_crowded).union(_mixed_buckets(dealt)), "mixed-buckets")
        placed = placed.select("key", "id", "n", "group").union(dealt)

    asking, asked = (F.ceil(count / TILE).cast("int") for count in (F.col("all") - F.col("largest"), F.col("all")))
    mixed = mixed.withColumns({"asking": asking, "asked": asked})
    # Every member is asked by each part of the other side, and those outside the largest group ask each part.
    tiled_rows = mixed.agg(F.sum(F.col("all") * F.col("asking") + (F.col("all") - F.col("largest")) * F.col("asked"))).first()[0] or 0
    placed = placed.join(mixed.select("key", "top", "asking", "asked"), "key").withColumn("largest", F.col("group") == F.col("top"))
    placed, _ = store_table(placed.join(sets.select("id", "sketch"), "id"), "placed")

    def side(rows: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        """Every row in one part of its side, once for each part of the other side."""
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).withColumn("own", F.pmod(F.xxhash64("id"), F.col(own)))
        row, column = ("own", "other") if asks else ("other", "own")
        tile = F.xxhash64("key", F.col(row).cast("int"), F.col(column).cast("int"))
        return rows.select(tile.alias("tile"), "id", "n", "group", "largest", F.lit(asks).alias("asks"), "sketch")

    tiled = side(placed.where(~F.col("largest")), True, "asking", "asked").union(side(placed, False, "asked", "asking"))
    tiled = tiled.withColumn("call", F.pmod("tile", F.lit(tiled_rows // SKETCHES + 1)))
    columns = "tile long, id long, group long, largest boolean, asks boolean"
    tiled, rows = store_table(tiled.groupBy("call").applyInArrow(_resembling, columns), "resembling")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(tiled.hint("merge"), "id")
    return texts.groupBy(F.pmod("tile", F.lit(rows // TEXTS + 1)).alias("call")).applyInArrow(_joining_links, "a long, b long")


def _confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those pairs whose full sets are similar."""
    parts = pairs.groupBy("a").agg((F.count(F.lit(1)) / SPOKES).cast("int").alias("last"))
    spokes = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("last") + 1).cast("int").alias("part"))
    own = parts.select("a", F.col("a").alias("b"), F.explode(F.sequence(F.lit(0), "last")).alias("part"))
    texts = docs.select(F.col("doc_id").cast("long").alias("b"), "text")
    # Never broadcast the pairs: their number grows with the documents.
    wanted = texts.join(spokes.union(own).hint("merge"), "b")
    return wanted.groupBy("a", "part").applyInArrow(_confirm, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest doc_id reachable) for every row.

    Two documents are linked if 100 * shared shingles >= 75 * all their shingles; words are compared
    with A to Z in lower case.  A null text, or one without words, is linked with nothing.  Rows that
    share a doc_id must share the text.  A null doc_id stays its own group, null.  Other columns are ignored.
    """
    sketches, _ = store_table(docs.select("doc_id", "text").mapInArrow(_sketch, SKETCH), "sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = usable.groupBy("same").agg(F.min_by(F.struct("n_shingles", "bands", "sketch"), "doc_id").alias("s"), F.min("doc_id").alias("id"))
    sets, _ = store_table(sets.select("same", "id", F.col("s.n_shingles").alias("n"), "s.bands", "s.sketch"), "sets")

    members = sets.select("id", "n", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("company")).where("company > 1")
    members, _ = store_table(members.join(shared, "key"), "buckets")
    stars, _ = store_table(_star_pairs(members, sets), "candidates")
    links, _ = store_table(_confirmed(docs, stars), "links")
    groups = least_reachable(links)

    more, n = store_table(_links_between_groups(docs, members, sets, groups), "links")
    if n:
        groups = least_reachable(links.union(more))

    one = sets.join(groups, "id", "left").select("same", F.coalesce("least", "id").alias("component"))
    found = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("same")).alias("same")).join(one, "same", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
