"""Join documents whose sets of word shingles overlap by a given Jaccard similarity.

1. Documents with equal shingle sets collapse into one representative.
2. MinHash bands deal representatives into buckets; two sets at the threshold
   miss each other in every bucket less than once in a billion pairs.
3. Each member of a bucket is compared with the bucket's smallest id.  That
   settles groups of near copies, however large, with one comparison each.
4. Buckets that still hold more than one component are searched with signature
   trees.  A node holds the OR of its members' token bitmaps, their range of
   sizes and their component.  Two trees are descended together, dropping node
   pairs that cannot overlap enough or already lie in one component.

Pairs are always decided on the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.llm.components import components
from formsight.llm.text import mix, slices, words_of
from formsight.session import work_dir

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, ROWS = 40, 3
# A document's bitmap tells shingles apart well enough to bound an overlap closely; trees hold a folded, coarser one.
BITMAP_BYTES, COARSE_BYTES = 512, 64
# Members of a bucket searched in one task; a larger bucket is dealt out in blocks, each pair of them a task.
BLOCK = 4096

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and their bounds.  Fewer than five words make one shingle."""
    words = words_of(texts, fold=True)
    hashes, first = words.windows(SHINGLE_WORDS)
    owner = words.owner[first]
    begin = np.cumsum(words.counts) - words.counts
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        has = words.counts[short] > k
        whole[has] += words.hashes[begin[short[has]] + k] * _FACTORS[k]
    hashes, owner = np.concatenate([hashes, mix(whole + np.uint64(1))]), np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(words.counts) + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets, edges = _shingle_sets(part.column("text"))
            sizes = np.diff(edges)
            full = np.flatnonzero(sizes)
            starts = edges[full]
            bands = np.zeros((part.num_rows, BANDS), np.uint64)
            marks = np.zeros((part.num_rows, 2), np.uint64)
            bits = np.zeros((part.num_rows, BITMAP_BYTES * 8), bool)
            if len(full):
                for band in range(BANDS):
                    key = np.full(len(full), band, np.uint64)
                    for factor in _FACTORS[band * ROWS : (band + 1) * ROWS]:
                        key = mix(key + np.minimum.reduceat(sets * factor, starts))
                    bands[full, band] = key
                marks[full, 0] = np.add.reduceat(mix(sets), starts)
                marks[full, 1] = np.bitwise_xor.reduceat(mix(sets + np.uint64(7)), starts)
                bits[np.repeat(np.arange(part.num_rows), sizes), sets % np.uint64(BITMAP_BYTES * 8)] = True
            offsets = np.arange(part.num_rows + 1, dtype=np.int32)
            packed = np.packbits(bits, axis=1)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_shingles": sizes,
                "mark1": marks[:, 0].view(np.int64), "mark2": marks[:, 1].view(np.int64),
                "bands": pa.ListArray.from_arrays(offsets * BANDS, bands.ravel().view(np.int64)),
                "bitmap": pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(offsets * BITMAP_BYTES), pa.py_buffer(packed)]),
            })


def _similar(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs whose exact sets are similar enough."""
        for batch in batches:
            for part in slices(batch, "text_b"):
                (left, at), (right, to) = _shingle_sets(part.column("text_a")), _shingle_sets(part.column("text_b"))
                yes = []
                for i in range(part.num_rows):
                    a, b = left[at[i] : at[i + 1]], right[to[i] : to[i + 1]]
                    common = len(a) + len(b) - len(np.union1d(a, b))
                    yes.append(len(a) > 0 and 100 * common >= percent * (len(a) + len(b) - common))
                yield part.select(["a", "b"]).filter(pa.array(yes, pa.bool_()))

    return keep


def _most_common(size: np.ndarray, bits: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Upper bound of the shingles shared: one whose bit the other side lacks is not."""
    return size - np.bitwise_count(bits & ~other).sum(axis=1)


def _may_link(sizes: tuple, bits: tuple, percent: int) -> np.ndarray:
    """Which pairs of members could still be similar enough."""
    most = np.minimum(_most_common(sizes[0], bits[0], bits[1]), _most_common(sizes[1], bits[1], bits[0]))
    return 100 * most >= percent * (sizes[0] + sizes[1] - most)


class _Tree:
    """Signature tree over bucket members sorted by size: level 0 holds single members, each level above halves the nodes."""

    def __init__(self, sizes: np.ndarray, bitmaps: np.ndarray, groups: np.ndarray):
        self.levels = [(sizes, sizes, bitmaps, groups)]
        while len(self.levels[-1][0]) > 1:
            low, high, bits, group = self.levels[-1]
            left = np.arange(0, len(low), 2)
            right = np.minimum(left + 1, len(low) - 1)
            self.levels.append((
                np.minimum(low[left], low[right]), np.maximum(high[left], high[right]), bits[left] | bits[right],
                np.where(group[left] == group[right], group[left], -1),  # -1: more than one component below
            ))

    def pairs(self, other: _Tree, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Members of the two trees that may be similar and lie in different components."""
        a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)
        for level in range(max(len(self.levels), len(other.levels)) - 1, -1, -1):
            one, two = self.levels[min(level, len(self.levels) - 1)], other.levels[min(level, len(other.levels) - 1)]
            kept = []
            for at in range(0, len(a), 1 << 17):
                i, j = a[at : at + (1 << 17)], b[at : at + (1 << 17)]
                apart = (one[3][i] != two[3][j]) | (one[3][i] < 0)
                i, j = i[apart], j[apart]
                if level:
                    # Nodes share nothing without a common bit, and no more than their smaller sizes allow.
                    may = (one[2][i] & two[2][j]).any(axis=1)
                    may &= 100 * np.minimum(one[1][i], two[1][j]) >= percent * np.maximum(one[0][i], two[0][j])
                else:
                    may = _may_link((one[0][i], two[0][j]), (one[2][i], two[2][j]), percent)
                kept.append((i[may], j[may]))
            a, b = (np.concatenate([k[s] for k in kept]) if kept else a[:0] for s in (0, 1))
            if level:
                a, b = _children(a, b, self.levels, other.levels, level)
        return a, b


def _children(a: np.ndarray, b: np.ndarray, one: list, two: list, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs one level down; a tree that is lower already keeps its node."""
    below = []
    for i in (0, 1) if level < len(one) else (None,):
        for j in (0, 1) if level < len(two) else (None,):
            x, y = a if i is None else 2 * a + i, b if j is None else 2 * b + j
            there = (x < len(one[min(level - 1, len(one) - 1)][0])) & (y < len(two[min(level - 1, len(two) - 1)][0]))
            below.append((x[there], y[there]))
    return np.concatenate([x for x, _ in below]), np.concatenate([y for _, y in below])


def _tree_pairs(percent: int):
    def search(bucket: pa.Table) -> pa.Table:
        sides = bucket.column("side").to_numpy()
        bucket = bucket.take(pa.array(np.lexsort((bucket.column("n_shingles").to_numpy(), sides))))
        sides = np.sort(sides)
        ids, sizes, groups = (bucket.column(c).to_numpy() for c in ("doc_id", "n_shingles", "component"))
        _, groups = np.unique(groups, return_inverse=True)
        bitmaps = np.frombuffer(b"".join(bucket.column("bitmap").to_pylist()), np.uint64).reshape(len(ids), -1)
        coarse = np.bitwise_or.reduce(bitmaps.reshape(len(ids), -1, COARSE_BYTES // 8), axis=1)
        parts = [np.flatnonzero(sides == s) for s in np.unique(sides)]
        trees = [_Tree(sizes[p], coarse[p], groups[p]) for p in parts]
        a, b = trees[0].pairs(trees[-1], percent)
        a, b = parts[0][a], parts[-1][b]
        may = [np.zeros(0, bool)]
        for at in range(0, len(a), 1 << 14):
            i, j = a[at : at + (1 << 14)], b[at : at + (1 << 14)]
            may.append(_may_link((sizes[i], sizes[j]), (bitmaps[i], bitmaps[j]), percent))
        may = np.concatenate(may)
        a, b = ids[a[may]], ids[b[may]]
        order = np.flatnonzero(a < b) if len(parts) == 1 else np.flatnonzero(a != b)
        return pa.table({"a": np.minimum(a, b)[order], "b": np.maximum(a, b)[order]})

    return search


def _meetings(in_main: Column) -> Column:
    """The ``side`` that a member of a bucket is dealt to, with every ``other`` side that it must meet.

    Sides of the largest component come first and do not meet one another.
    """
    place = F.xxhash64("doc_id")
    side = F.when(in_main, F.pmod(place, F.col("main_sides"))).otherwise(F.col("main_sides") + F.pmod(place, F.col("other_sides"))).cast("int")
    others = F.sequence(F.when(in_main, F.col("main_sides")).otherwise(0), F.col("main_sides") + F.col("other_sides") - 1)
    return F.transform(others, lambda other: F.struct(side.alias("side"), other.alias("other")))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id each document is linked to, directly or through others.

    Two documents link when their sets of five-word shingles, with A-Z in lower
    case, share at least ``percent`` in a hundred of their union.  A text of one
    to four words is one shingle.  NULL and empty texts have no shingles and
    link to nothing.  Repeated rows are returned each; ids should be unique;
    other columns are ignored.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "shingle-signatures")
    docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, mark1 long, mark2 long, bands array<long>, bitmap binary"
    ).write.parquet(f"{folder}/all")
    signed = spark.read.parquet(f"{folder}/all")
    same_set = ["mark1", "mark2", "n_shingles"]
    kinds = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("kind"))
    # The first of each set carries its bands on.
    firsts = signed.join(kinds.select(F.col("kind").alias("doc_id")), "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("bucket"))
    shared = firsts.groupBy("bucket").agg(F.min("doc_id").alias("lead"), F.count(F.lit(1)).alias("members")).where("members > 1")
    firsts.join(shared, "bucket").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    docs.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "text").dropDuplicates(["doc_id"]).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    def exact(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .mapInArrow(_similar(percent), "a long, b long")
        )

    exact(buckets.where("doc_id <> lead").select(F.col("lead").alias("a"), F.col("doc_id").alias("b")).distinct()).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    found = components(links)

    placed = buckets.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    # A bucket's largest component is linked already, so its members only need to meet the others, which are few as a rule.
    sizes = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    open_buckets = sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.ceil(F.max("n") / BLOCK).cast("int").alias("main_sides"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK).cast("int").alias("other_sides")).where("other_sides > 0")
    dealt = (
        placed.join(open_buckets, "bucket").join(signed.select("doc_id", "n_shingles", "bitmap").dropDuplicates(["doc_id"]), "doc_id")
        .select("doc_id", "n_shingles", "bitmap", "component", "bucket", F.explode(_meetings(F.col("component") == F.col("main"))).alias("m"))
        .select("doc_id", "n_shingles", "bitmap", "component", "bucket", "m.side", F.least("m.side", "m.other").alias("one"), F.greatest("m.side", "m.other").alias("two"))
    )
    rest = exact(dealt.groupBy("bucket", "one", "two").applyInArrow(_tree_pairs(percent), "a long, b long").distinct())
    found = components(links.union(rest))

    named = kinds.join(found, kinds.kind == found.id, "left").select(*same_set, F.coalesce("component", "kind").alias("component_id"))
    return signed.join(named, same_set, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
