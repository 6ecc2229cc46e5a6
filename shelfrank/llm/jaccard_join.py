"""Exact Jaccard join of documents on word 5-grams by T-occurrence search.

Two documents link when their sets of distinct five-word shingles have a Jaccard similarity
of at least 0.8. The join keeps every link's effect but never lists all pairs of a group:

1. Each text is hashed once into its sorted shingle set. Documents with equal sets form one
   class; from here on only classes count.
2. Shingles are put in one global order: frequent ones last. Two linked sets share a shingle
   within the first fifth of either (prefix filter), so an inverted index of these prefixes
   brings every linked pair together. Each inverted list hands its members to the list's
   smallest class, which makes a few groups of sets that may link.
3. Every set has a bit table a thirty-second of its size. The bits in which two tables differ are a lower bound of the shingles
   in which the sets differ, so sets that cannot link with any other of their group are dropped before
   the full sets are sent anywhere.
4. Each group is searched for sets with the required overlap T: the short inverted lists are
   merged, the longest ones are only probed for sets that can still reach T (DivideSkip).
   A group returns links that span its components. Very large groups are dealt out as pairs
   of blocks.
5. Links are contracted to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm import words
from shelfrank.llm.components import smallest_reachable
from shelfrank.llm.filters import likely_matches
from shelfrank.sources.store import ensure_checkpoint_dir

WIDTH = 5
MIN_PERCENT = 80
# A shingle is frequent when this share of the documents of one task holds it. A set of n
# shingles spends n, so at most mean set size / share shingles of each task can be frequent.
FREQUENT_SHARE = 1 / 2500
# The most frequent shingles that are ordered last. The limit bounds the broadcast table;
# shingles beyond it only make longer inverted lists, links stay whole.
MAX_FREQUENT = 1_000_000
BLOCK_SETS = 4096


def shingle_sets(texts) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A text of fewer words than a shingle has its
    whole word sequence as the only one; a missing text or one without words has none."""
    for _, block, offsets in words.grouped_texts(texts):
        starts, hashes = words.word_hashes(block, words.FOLDED)
        cuts = np.searchsorted(starts, np.append(offsets, len(block) + 1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield np.unique(words.window_hashes(hashes[a:b], min(WIDTH, b - a))) if b > a else hashes[:0]


def _keyed_sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """(set id, shingles) of each text; equal sets have equal ids."""
    for one in shingle_sets(batch.column("text").to_pylist()):
        yield int(words.mix(one ^ np.uint64(len(one))).sum(dtype=np.uint64).astype(np.int64)), one


def bit_table(shingles: np.ndarray) -> bytes:
    """Parity of the number of shingles per slot. The slots are a power of two, at least two per shingle."""
    slots = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _set_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keyed = [(key, len(one), bit_table(one)) for key, one in _keyed_sets(batch)]
        columns = [pa.array([row[i] for row in keyed], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "set_id", "n_shingles", "bits"])


def _new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """(set id, shingles) of each class with shingles, once per task."""
    seen = set()
    for batch in batches:
        for key, one in _keyed_sets(batch):
            if len(one) and key not in seen:
                seen.add(key)
                yield key, one


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, one in _new_sets(batches):
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([one.tobytes()], pa.binary())], names=["set_id", "shingles"])


def _frequent_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counted, counts, waiting, size, n = np.empty(0, np.uint64), np.empty(0, np.int64), [], 0, 0

    def merged():
        values = np.concatenate([counted, *waiting])
        order = np.argsort(values)
        weight = np.concatenate([counts, np.ones(len(values) - len(counted), np.int64)])[order]
        values = values[order]
        first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
        return values[first], np.add.reduceat(weight, first) if len(first) else counts[:0]

    for _, one in _new_sets(batches):
        waiting.append(one)
        size, n = size + len(one), n + 1
        if size > 2_000_000:
            counted, counts = merged()
            # Only what can still reach the share by its mean so far stays (lossy counting).
            keep = counts > max(1, n * FREQUENT_SHARE / 2)
            counted, counts, waiting, size = counted[keep], counts[keep], [], 0
    counted, counts = merged()
    keep = counts >= max(3, n * FREQUENT_SHARE)
    yield pa.RecordBatch.from_arrays(
        [pa.array(counted[keep].view(np.int64)), pa.array(counts[keep])], names=["shingle", "n"]
    )


def prefix_length(n: int) -> int:
    """How many of a set's first shingles a linked set must meet: n - ceil(0.8 n) + 1."""
    return n - -(-MIN_PERCENT * n // 100) + 1


def index_length(n: int) -> int:
    """The same when the linked set is at least as large: their overlap is then at least 1.6 n / 1.8."""
    return n - -(-2 * MIN_PERCENT * n // (100 + MIN_PERCENT)) + 1


def _prefixes(frequent):
    """Index rows of the prefixes: shingle, set id, set size, and whether the shingle is within the index length.
    ``frequent`` is a broadcast of sorted shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late, rows = frequent.value, []
        for key, one in _new_sets(batches):
            last = np.zeros(len(one), bool)
            if len(late):
                last = late[np.minimum(np.searchsorted(late, one), len(late) - 1)] == one
            rows.append((np.concatenate([one[~last], one[last]])[: prefix_length(len(one))], key, len(one)))
            if len(rows) == 2000:
                yield _index_rows(rows)
                rows = []
        if rows:
            yield _index_rows(rows)

    return run


def _index_rows(rows: list[tuple[np.ndarray, int, int]]) -> pa.RecordBatch:
    shingles, keys, sizes = zip(*rows, strict=True)
    lengths = [len(s) for s in shingles]
    indexed = np.concatenate([np.arange(length) < index_length(size) for length, size in zip(lengths, sizes, strict=True)])
    columns = [np.concatenate(shingles).view(np.int64), np.repeat(keys, lengths), np.repeat(sizes, lengths).astype(np.int32), indexed]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "set_id", "size", "indexed"])


def may_link(sizes: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Which sets of a group may link with another one, by their sizes and bit tables."""
    order = np.argsort(sizes, kind="stable")
    sizes, tables = sizes[order], [tables[i] for i in order]
    width = np.array([len(t) for t in tables])
    stacks = {w: np.stack([t for t in tables if len(t) == w]) for w in set(width.tolist())}
    begins = {w: int(np.searchsorted(width, w)) for w in stacks}
    found = np.zeros(len(sizes), bool)
    for q in range(1, len(sizes)):
        n = int(sizes[q])
        first = int(np.searchsorted(sizes, -(-MIN_PERCENT * n // 100)))
        table = tables[q]
        # Admissible sets have tables as wide or half as wide; a table folds to half its width.
        for w in (len(table), len(table) // 2):
            low = max(first, begins.get(w, q))
            high = min(q, low + len(stacks[w]) - (low - begins[w])) if w in stacks else low
            if low >= high:
                continue
            mine = table if w == len(table) else table[:w] ^ table[w:]
            others = stacks[w][low - begins[w] : high - begins[w]]
            differ = np.bitwise_count(others ^ mine).sum(axis=1, dtype=np.int64)
            both = n + sizes[low:high]
            near = (100 + MIN_PERCENT) * differ <= (100 - MIN_PERCENT) * both
            found[low:high] |= near
            found[q] |= near.any()
    out = np.zeros(len(sizes), bool)
    out[order] = found
    return out


def _possible(group: pa.Table) -> pa.Table:
    tables = [np.frombuffer(x.as_buffer(), np.uint8) for x in group.column("bits")]
    keep = may_link(group.column("n_shingles").to_numpy(), tables)
    return group.select(["leader", "low", "high", "set_id"]).filter(pa.array(keep))


def links_in_group(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Positions of linked sets, as few pairs as join each component of the group.

    Every set is searched among the sets before it in order of size. With T the overlap that
    the smallest admissible set needs, the L longest of its inverted lists are set aside: a
    set that is on fewer than T - L of the others cannot reach T. The survivors are looked up
    in the long lists by binary search.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    m = len(order)
    member = np.repeat(np.arange(m), sizes)
    values = np.concatenate([sets[i] for i in order])
    _, token = np.unique(values, return_inverse=True)
    postings = np.sort(token * m + member)  # inverted lists, one after the other
    starts = np.searchsorted(postings, np.arange(token.max() + 2) * m)
    on_list = postings % m
    root = np.arange(m)
    found = []
    ends = np.cumsum(sizes)
    for q in range(1, m):
        n = int(sizes[q])
        first = int(np.searchsorted(sizes[:q], -(-MIN_PERCENT * n // 100)))
        if first == q:
            continue
        own = token[ends[q] - n : ends[q]]
        lengths = starts[own + 1] - starts[own]
        own, lengths = own[lengths > 1], lengths[lengths > 1]
        need = -(-MIN_PERCENT * n // 100)
        if len(own) <= need // 2:
            continue
        by_length = np.argsort(lengths, kind="stable")
        n_long = min(len(own) - 1, int(need / (np.log2(lengths.max()) + 1)))
        short, long = own[by_length[: len(own) - n_long]], own[by_length[len(own) - n_long :]]
        runs = starts[short + 1] - starts[short]
        at = np.repeat(starts[short] - np.append(0, np.cumsum(runs)[:-1]), runs) + np.arange(runs.sum())
        overlap = np.bincount(on_list[at], minlength=m)[first:q]
        near = first + np.flatnonzero((overlap >= need - n_long) & (root[first:q] != root[q]))
        if not len(near):
            continue
        keys = long[:, None] * m + near[None, :]
        probe = np.minimum(np.searchsorted(postings, keys), len(postings) - 1)
        overlap = overlap[near - first] + (postings[probe] == keys).sum(axis=0)
        for r in near[100 * overlap >= MIN_PERCENT * (n + sizes[near] - overlap)]:
            if root[r] != root[q]:
                root[root == root[q]] = root[r]
                found.append((order[q], order[r]))
    return found


def _links(group: pa.Table) -> pa.Table:
    keys = group.column("set_id").to_pylist()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
    pairs = links_in_group(sets) if len(sets) > 1 else []
    return pa.table(
        {"u": pa.array([keys[a] for a, _ in pairs], pa.int64()), "v": pa.array([keys[b] for _, b in pairs], pa.int64())}
    )


def _candidate_groups(index: DataFrame) -> DataFrame:
    """(leader, block pair, set id): the sets that may link, in groups where each two of them meet.

    An inverted list is ordered by set size. A set may link with a smaller one that holds the shingle within its index
    length; where no such set of sufficient size stands before it, the list is cut. Each stretch of several sets goes to the
    group of its first one. Groups over BLOCK_SETS sets become pairs of blocks, so that no task holds more than
    two blocks.
    """
    by_size = Window.partitionBy("shingle").orderBy("size", F.desc("indexed"), "set_id")
    before = F.last(F.when(F.col("indexed"), F.col("size")), ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    first = F.last(F.when(F.col("begins"), F.col("set_id")), ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, 0))
    groups = (
        index.withColumn("begins", F.coalesce(100 * before < MIN_PERCENT * F.col("size"), F.lit(True)))
        .withColumn("ends", F.lead("begins", 1, True).over(by_size))
        .withColumn("leader", first)
        .filter("not (begins and ends)")
        .select("leader", "set_id")
        .distinct()
        .checkpoint()
    )
    blocks = groups.groupBy("leader").agg(F.count("*").alias("n")).filter("n > 1").select("leader", F.ceil(F.col("n") / BLOCK_SETS).alias("blocks"))
    own, other = F.pmod(F.xxhash64("set_id"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        groups.join(blocks, "leader")
        .select("leader", "set_id", own.alias("own"), other.alias("other"))
        .select("leader", "set_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of near-duplicate documents for every row of ``docs`` (doc_id, text; other columns
    are ignored).

    Returns doc_id, n_shingles and component_id: the smallest doc_id reachable over links, its own included.
    A missing or wordless text has no shingles and links with nothing. Repeated
    rows return repeated rows. A row without doc_id keeps a null component unless it links with
    documents that have one. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = texts.mapInArrow(_set_ids, "doc_id long, set_id long, n_shingles long, bits binary").checkpoint()
    frequent = (
        texts.mapInArrow(_frequent_in_task, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle")
        .limit(MAX_FREQUENT)
        .toArrow()
    )
    late = spark.sparkContext.broadcast(np.sort(frequent.column("shingle").to_numpy().view(np.uint64)))
    index = texts.mapInArrow(_prefixes(late), "shingle long, set_id long, size int, indexed boolean")
    classes = (
        sets.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"))
        .checkpoint()
    )
    groups = (
        _candidate_groups(index)
        .join(classes.select("set_id", "n_shingles", "bits"), "set_id")
        .groupBy("leader", "low", "high")
        .applyInArrow(_possible, "leader long, low long, high long, set_id long")
        .checkpoint()
    )

    # Only texts of candidate sets are read again; one text stands for each set.
    some_id = F.coalesce("first_id", F.lit(-1)).alias("id")
    candidates = classes.join(groups.select("set_id").distinct(), "set_id", "left_semi").select(some_id)
    again = likely_matches(texts.withColumn("id", F.coalesce("doc_id", F.lit(-1))), candidates, "id").drop("id")
    members = again.mapInArrow(_packed_sets, "set_id long, shingles binary")
    members = members.join(groups.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"])
    links = (
        groups.join(members, "set_id")
        .groupBy("leader", "low", "high")
        .applyInArrow(_links, "u long, v long")
    )

    u = classes.select(F.col("set_id").alias("u"), F.col("first_id").alias("first_u"))
    v = classes.select(F.col("set_id").alias("v"), F.col("first_id").alias("first_v"))
    linked = links.join(u, "u").join(v, "v").select(F.col("first_u").alias("u"), F.col("first_v").alias("v"))
    roots = smallest_reachable(linked)
    named = classes.join(roots, classes.first_id == roots.node, "left").select(
        "set_id", F.coalesce("root", "first_id").alias("component_id")
    )
    # Wordless documents share a set id; they take part in no join.
    key = F.when(F.col("n_shingles") > 0, F.col("set_id"))
    return (
        sets.select("doc_id", "n_shingles", key.alias("set_id"))
        .join(named, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
