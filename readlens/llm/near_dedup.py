"""Near duplicates: groups of documents linked by shared word runs.

A document is the set of its five-word runs; two are linked when the sets' Jaccard
similarity is at least 0.75. Candidates come from MinHash by one permutation: each
run is hashed once, the hash range is cut into bins, and a bin keeps its smallest hash.
An empty bin borrows from the first filled one in a random order of its own, which keeps
the signatures of short texts unbiased. Bins are banded, and documents that agree in a
whole band share a bucket. With 48 bands of 6 bins, a pair at 0.75 shares no bucket in 8
of 100,000 cases, and a pair at 0.8 in 5 of 10 million.

Pairs within a bucket are never all compared:

1. Documents with equal sets count as one.
2. Every document is compared with one centre only: of the smallest documents of its
   buckets, the one it shares most buckets with. A group of n costs n comparisons.
3. Copies of one text may each be similar to some of the others only. So in buckets that
   still hold several groups, documents outside the largest group are compared with a few
   of its members; most groups meet here.
4. What stars can miss is completed: documents still outside the largest group of a bucket
   are compared with those of other groups that share one of their rarest runs. Two sets that are
   similar enough always do, while pages that only share a template don't, since the
   template's runs are the common ones. Bitmaps of the sets and the places of the shared runs
   rule most of these pairs out, copies edited a little too much included.

The number of steps is the same for every table. After a step, groups stand for their
documents, so joining groups again handles few rows.

Every link is confirmed on the full sets.

Defined cases: a text of fewer than five words is one run; a null text or one without
words has no runs and links with nothing, not even its like; rows that repeat an id and
a text come out once each; rows with a null id are a group of their own texts only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from readlens.llm.shingles import shingle_hashes
from readlens.llm.tables import if_few, join_groups, rows_that_stay, stored
from readlens.operators.graphs import connected_components

WORDS = 5
SIMILAR_PERCENT = 75
BANDS, ROWS = 48, 6
BINS = BANDS * ROWS
STAR_CENTRES = 4

SIGNATURES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text_hash", pa.int64()),
        ("n_shingles", pa.int64()),
        ("set_id", pa.string()),
        ("bands", pa.list_(pa.int64())),
    ]
)
SETS = pa.schema(
    [("doc_id", pa.int64()), ("shingles", pa.list_(pa.int64())), ("bitmap", pa.list_(pa.int64()))]
)
BITMAP_WORDS = 16  # of 64 bits
SLOTS = 2**20


def borrow_order() -> np.ndarray:
    """For each bin, the order in which it looks for a filled bin."""
    return np.argsort(np.random.default_rng(0).random((BINS, BINS)), axis=1)


def signatures(sets: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """One row of bins for each sorted, non-empty set of hashes."""
    lowest = np.zeros((len(sets), BINS), np.uint64)
    filled = np.zeros((len(sets), BINS), bool)
    width = np.uint64(2**64 // BINS + 1)
    for row, hashes in enumerate(sets):
        bins, first = np.unique(hashes // width, return_index=True)
        lowest[row, bins.astype(np.int64)] = hashes[first]
        filled[row, bins.astype(np.int64)] = True
    row, empty = np.nonzero(~filled)
    found = lowest.copy()
    for attempt in range(BINS):
        if not len(row):
            break
        lender = order[empty, attempt]
        lends = filled[row, lender]
        found[row[lends], empty[lends]] = lowest[row[lends], lender[lends]]
        row, empty = row[~lends], empty[~lends]
    return found


def band_hashes(bins: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each band of each row of ``bins``."""
    mix = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio, odd
    banded = bins.reshape(len(bins), BANDS, ROWS)
    mixed = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * mix, banded.shape[:2]).copy()
    for i in range(ROWS):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * mix + banded[:, :, i]
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order = borrow_order()
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            sets = [np.unique(shingle_hashes(text.as_py() or "", WORDS)) for text in batch.column(2)]
            held = [s for s in sets if len(s)]
            bands = iter(band_hashes(signatures(held, order)) if held else [])
            columns = [
                batch.column(0),
                batch.column(1),
                [len(s) for s in sets],
                [xxhash.xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets],
                [next(bands) if len(s) else None for s in sets],
            ]
            yield pa.record_batch(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, SIGNATURES, strict=True)],
                schema=SIGNATURES,
            )


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """A bitmap in which every hash flips its bit, so that hashes in both of two sets cancel out."""
    size = 64 * BITMAP_WORDS
    flips = np.bincount((hashes.view(np.uint64) % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits(flips % 2 == 1).view(np.int64)


def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            sets = [np.unique(shingle_hashes(text.as_py() or "", WORDS)).view(np.int64) for text in batch.column(1)]
            columns = [pa.array(list(c), SETS.field(1).type) for c in (sets, map(bitmap, sets))]
            yield pa.record_batch([batch.column(0), *columns], schema=SETS)


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (``src, dst``) whose full sets are similar enough."""
    first = sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("_a"))
    second = sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    total = F.size("_a") + F.size("_b") - shared
    return (
        pairs.join(first, "src").join(second, "dst").where(shared * 100 >= total * SIMILAR_PERCENT).select("src", "dst")
    )


def may_link(a: str, b: str):
    """Sets whose sizes differ more than this can't be similar enough."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * SIMILAR_PERCENT


def stars(crowded: DataFrame) -> DataFrame:
    """One comparison a document: with the centre it shares most buckets with (``src`` the document, ``dst`` the centre)."""
    shared = (
        crowded.where((F.col("doc_id") != F.col("centre")) & may_link("n_shingles", "centre_shingles"))
        .groupBy("doc_id", "centre")
        .agg(F.count(F.lit(1)).alias("buckets"))
    )
    best = F.max_by("centre", F.struct("buckets", -F.col("centre")))
    return shared.groupBy("doc_id").agg(best.alias("dst")).select(F.col("doc_id").alias("src"), "dst")


def with_groups(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that hold several groups, with their group and their bucket's state.

    ``largest`` is the bucket's largest group and ``centre`` a member of it.
    """
    members = crowded.select("bucket", "doc_id", "n_shingles").join(groups, "doc_id")
    drawn = F.min(F.struct(F.xxhash64("doc_id", "bucket"), "doc_id", "n_shingles"))
    per_group = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), drawn.alias("drawn"))
    buckets = (
        per_group.groupBy("bucket")
        .agg(F.max(F.struct("n", "component", "drawn")).alias("most"), F.count(F.lit(1)).alias("n_groups"))
        .where("n_groups > 1")
        .select(
            "bucket",
            F.col("most.component").alias("largest"),
            F.col("most.drawn.doc_id").alias("centre"),
            F.col("most.drawn.n_shingles").alias("centre_shingles"),
        )
    )
    return join_groups(members, buckets, "bucket", "inner")


def more_stars(members: DataFrame) -> DataFrame:
    """Comparisons of documents outside their buckets' largest groups with a few of those groups' members."""
    outside = members.where((F.col("component") != F.col("largest")) & may_link("n_shingles", "centre_shingles"))
    centres = F.slice(F.sort_array(F.collect_set(F.struct(F.xxhash64("doc_id", "centre"), "centre"))), 1, STAR_CENTRES)
    return outside.groupBy("doc_id").agg(centres.alias("few")).select(F.col("doc_id").alias("src"), F.explode("few.centre").alias("dst"))


def rarest_runs(sets: DataFrame) -> DataFrame:
    """Each document once for each of its rarest runs (``run``), so many that similar sets share one.

    Runs are ranked by how many sets hold a run of their slot, which orders them alike everywhere.
    ``place`` counts the document's rarer runs, and ``rarer`` is the last of these.
    """
    slot = F.explode(F.transform("shingles", lambda run: F.pmod(run, F.lit(SLOTS)))).alias("slot")
    counted = sets.select(slot).groupBy("slot").count().toArrow()
    held = np.zeros(SLOTS, np.int64)
    held[counted["slot"].to_numpy()] = counted["count"].to_numpy()
    ranks = sets.sparkSession.sparkContext.broadcast(held)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for shingles in batch.column(1):
                runs = shingles.values.to_numpy()
                least_shared = -(-len(runs) * SIMILAR_PERCENT // 100)
                found.append(runs[np.lexsort((runs, ranks.value[runs % SLOTS]))[: len(runs) - least_shared + 1]])
            sizes = [len(runs) for runs in found[1:]]
            run = np.concatenate(found)
            place = np.concatenate([np.empty(0, np.int64), *map(np.arange, sizes)])
            columns = [np.repeat(batch.column(0).to_numpy(), sizes), run, place, pa.array(np.roll(run, 1), mask=place == 0)]
            yield pa.record_batch(columns, ["doc_id", "run", "place", "rarer"])

    return sets.select("doc_id", "shingles").mapInArrow(rarest, "doc_id long, run long, place long, rarer long")


def completion(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The comparisons that stars left out: across groups, where the rarest runs meet.

    Two sets meet at the rarest run that they share, and seldom again: not where the run before is
    shared too, nor where more runs are rarer than similar sets may differ in.
    """
    outside = F.max(F.col("component") != F.col("largest")).alias("outside")
    left = stored(members.groupBy("doc_id", "n_shingles", "component").agg(outside), "unsettled")
    open_sets = stored(sets.join(if_few(left.select("doc_id")), "doc_id", "left_semi"), "unsettled-sets")
    bits = [f"bits_{i}" for i in range(BITMAP_WORDS)]
    bitmaps = open_sets.select("doc_id", *[F.col("bitmap")[i].alias(b) for i, b in enumerate(bits)])
    placed = stored(rarest_runs(open_sets).join(left.join(bitmaps, "doc_id"), "doc_id"), "rarest-runs")
    a, b = placed.where("outside").alias("a"), placed.alias("b")
    # Every bit that only one of two bitmaps has stands for a run that only one of the sets has,
    # and so does every run that is rarer than the rarest shared one.
    differing = sum(F.bit_count(F.col(f"a.{b}").bitwiseXOR(F.col(f"b.{b}"))) for b in bits)
    apart = F.greatest(differing, F.col("a.place") + F.col("b.place"))
    first = F.coalesce(F.col("a.rarer") != F.col("b.rarer"), F.lit(True))
    both = F.col("a.n_shingles") + F.col("b.n_shingles")
    may = (both - apart) * 100 >= (both + apart) * SIMILAR_PERCENT
    across = F.col("a.component") != F.col("b.component")
    once = ~F.col("b.outside") | (F.col("a.doc_id") > F.col("b.doc_id"))
    pairs = a.join(b, (F.col("a.run") == F.col("b.run")) & across & once & first & may)
    return pairs.select(F.col("a.doc_id").alias("src"), F.col("b.doc_id").alias("dst"))


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``doc_id, component``) after joining those that ``links`` connect."""
    first, second = (groups.select(F.col("doc_id").alias(end), F.col("component").alias(f"{end}_group")) for end in ("src", "dst"))
    across = links.join(first, "src").join(second, "dst").select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst"))
    across = stored(across.where("src != dst").distinct(), "group-links")
    if across.isEmpty():
        return groups
    ends = across.select(F.col("src").alias("node")).union(across.select("dst"))
    joined = connected_components(ends, across).select(F.col("node").alias("component"), F.col("component").alias("_joined"))
    return stored(join_groups(groups, joined, "component").select("doc_id", F.coalesce("_joined", "component").alias("component")), "groups")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group near duplicates and keep the document with the smallest id of each group.

    Returns one row per document: ``doc_id``, ``n_shingles`` (distinct runs),
    ``component_id`` (the smallest id of its group), ``kept`` and ``text_hash``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    hashed = texts.select("doc_id", F.xxhash64("text"), "text")
    signed = stored(hashed.mapInArrow(sign, from_arrow_schema(SIGNATURES)), "signatures")
    same_set = stored(
        signed.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_id", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands")),
        "sets",
    )
    placed = same_set.select(F.col("first_id").alias("doc_id"), "n_shingles", F.explode("bands").alias("bucket"))
    centres = (
        placed.groupBy("bucket")
        .agg(F.min(F.struct("doc_id", "n_shingles")).alias("c"), F.count(F.lit(1)).alias("size"))
        .where("size > 1")
        .select("bucket", F.col("c.doc_id").alias("centre"), F.col("c.n_shingles").alias("centre_shingles"))
    )
    crowded = stored(join_groups(placed, if_few(stored(centres, "centres")), "bucket", "inner"), "buckets")
    candidates = stored(crowded.select("doc_id").distinct(), "candidates")
    sets = stored(texts.join(if_few(candidates), "doc_id", "left_semi").mapInArrow(list_sets, from_arrow_schema(SETS)), "shingles")
    groups = merged(candidates.withColumn("component", F.col("doc_id")), similar(stars(crowded), sets))
    groups = merged(groups, similar(stored(more_stars(with_groups(crowded, groups)), "pairs"), sets))
    groups = merged(groups, similar(stored(completion(with_groups(crowded, groups), sets).distinct(), "pairs"), sets))
    of_set = same_set.join(groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "set_id", F.coalesce("component", "first_id").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return join_groups(signed.select("doc_id", "n_shingles", "set_id", "text_hash"), of_set, "set_id").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; a repeated row stays once."""
    return rows_that_stay(docs, near_duplicates(docs, id_col, text_col), id_col, F.xxhash64(F.col(text_col).cast("string")))
