"""Near-duplicate documents by b-bit MinHash.

1. Each text becomes its set of distinct four-word shingles and, from that, 160 minima of hashed shingles. Equal sets form one
   class; from here on only classes count.
2. Banding: every four minima give one of 40 buckets. Sets of similarity 0.8 share none of them once in a billion times.
   The members of a bucket go to the bucket's smallest class, so those of many buckets meet in one group.
3. Of each minimum only the last four bits are kept, packed into 80 bytes. The bits in which two signatures agree estimate the
   similarity of their sets, once chance agreement is taken off. Sets that resemble no other of their group are dropped
   before any full set is sent.
4. The remaining sets are confirmed on their shingles. A group is walked from set to set, each compared only with sets not reached
   yet, so a large group of near copies costs little more than its own size.
5. Links are contracted to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import words
from shelfrank.llm.components import smallest_reachable
from shelfrank.llm.filters import likely_matches
from shelfrank.sources.store import ensure_checkpoint_dir

WIDTH = 4
MIN_PERCENT = 80
BANDS = 40
ROWS = 4
BITS = 4
# Estimated similarity from which sets are confirmed. The estimate of a pair at 0.8 is lower once in 10^9 times.
MIN_ESTIMATE = 0.56
# Larger groups are dealt out as pairs of blocks of about so many sets and shingles.
BLOCK_SETS = 4096
BLOCK_SHINGLES = 4_000_000

_MULTIPLIERS = words.mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_EACH_FIRST_BIT = np.uint64(0x1111111111111111)


def shingle_sets(texts) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words has its word sequence as the only one."""
    for _, block, offsets in words.grouped_texts(texts):
        starts, hashes = words.word_hashes(block, words.FOLDED)
        cuts = np.searchsorted(starts, np.append(offsets, len(block) + 1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield np.unique(words.window_hashes(hashes[a:b], min(WIDTH, b - a))) if b > a else hashes[:0]


def set_id(shingles: np.ndarray) -> int:
    """Equal sets have equal ids."""
    return int(words.mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64).astype(np.int64))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, the least hash of its shingles under each of the hash functions."""
    values = np.concatenate(sets)
    starts = np.append(0, np.cumsum([len(s) for s in sets])[:-1])
    return np.stack([np.minimum.reduceat(values * m, starts) for m in _MULTIPLIERS], axis=1)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One bucket per band: the hash of its minima and its number."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(least), BANDS))
    for k in range(ROWS):
        keys = words.mix(keys + least[:, k::ROWS])
    return keys


def packed(least: np.ndarray) -> np.ndarray:
    """The last BITS bits of every minimum, sixteen to a word. They are mixed first, as equal low bits of unequal minima
    would otherwise go together."""
    low = (words.mix(least) & np.uint64((1 << BITS) - 1)).reshape(len(least), -1, 64 // BITS)
    return (low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))).sum(axis=2, dtype=np.uint64)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of a signature with others, corrected for minima that agree by chance."""
    differ = one ^ others
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    agree = 1 - np.bitwise_count(differ & _EACH_FIRST_BIT).sum(axis=1, dtype=np.int64) / (BANDS * ROWS)
    chance = 0.5**BITS
    return (agree - chance) / (1 - chance)


def similar(sizes: np.ndarray, signatures: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    """Those of ``others`` that may link with ``one`` by size and signature."""
    small, large = np.minimum(sizes[one], sizes[others]), np.maximum(sizes[one], sizes[others])
    others = others[100 * small >= MIN_PERCENT * large]
    return others[estimate(signatures[one], signatures[others]) >= MIN_ESTIMATE]


def _signatures(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "set_id", "n_shingles", "signature", "buckets"]
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            sets = list(shingle_sets(part.column("text").to_pylist()))
            full = [i for i, s in enumerate(sets) if len(s)]
            signatures, buckets = [None] * len(sets), [None] * len(sets)
            if full:
                least = minima([sets[i] for i in full])
                for i, bits, keys in zip(full, packed(least), band_keys(least).view(np.int64), strict=True):
                    signatures[i], buckets[i] = bits.tobytes(), keys
            columns = [
                pa.array([set_id(s) for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(signatures, pa.binary()),
                pa.array(buckets, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=names)


def _with_partner(group: pa.Table) -> pa.Table:
    """The sets of a group that may link with another one."""
    sizes, signatures = group.column("n_shingles").to_numpy(), _signatures(group.column("signature"))
    found, everyone = np.zeros(len(sizes), bool), np.arange(len(sizes))
    for one in everyone:
        if not found[one]:
            near = similar(sizes, signatures, one, everyone)
            found[near] |= len(near) > 1
    return group.select(["leader", "low", "high", "set_id"]).filter(pa.array(found))


def overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of the other sets shares with ``one``; all are sorted and not empty."""
    values = np.concatenate(others)
    hit = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    return np.add.reduceat(hit, np.append(0, np.cumsum([len(s) for s in others])[:-1]), dtype=np.int64)


def links_in_group(sets: list[np.ndarray], signatures: np.ndarray) -> list[tuple[int, int]]:
    """Confirmed links that span each component of the sets."""
    sizes = np.array([len(s) for s in sets])
    waiting = np.ones(len(sets), bool)
    found = []
    for seed in range(len(sets)):
        reached = [seed] if waiting[seed] else []
        waiting[seed] = False
        while reached:
            one = reached.pop()
            near = similar(sizes, signatures, one, np.flatnonzero(waiting))
            for i in range(0, len(near), 256):
                part = near[i : i + 256]
                both = overlaps(sets[one], [sets[k] for k in part])
                linked = part[100 * both >= MIN_PERCENT * (sizes[one] + sizes[part] - both)].tolist()
                waiting[linked] = False
                reached += linked
                found += [(one, k) for k in linked]
    return found


def _links(group: pa.Table) -> pa.Table:
    keys = group.column("set_id").to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
    pairs = np.array(links_in_group(sets, _signatures(group.column("signature"))), np.int64).reshape(-1, 2)
    return pa.table({"u": keys[pairs[:, 0]], "v": keys[pairs[:, 1]]})


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for one in shingle_sets(batch.column("text").to_pylist()):
            if len(one):
                yield pa.RecordBatch.from_arrays([pa.array([set_id(one)]), pa.array([one.tobytes()], pa.binary())], names=["set_id", "shingles"])


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """leader, low, high, set_id: groups in which any two sets that share a bucket meet; large ones as pairs of blocks."""
    buckets = classes.select("set_id", F.explode("buckets").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")).filter("leader < last")
    members = buckets.join(shared, "bucket").select("leader", "set_id").distinct().checkpoint()
    sized = members.join(classes.select("set_id", "n_shingles"), "set_id")
    blocks = sized.groupBy("leader").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    own, other = F.pmod(F.xxhash64("set_id"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        members.join(blocks, "leader")
        .select("leader", "set_id", own.alias("own"), other.alias("other"))
        .select("leader", "set_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of near-duplicate documents for every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links, its own included) and kept: whether the row
    is the one that stays of its component. Texts read in lower case (A-Z only). A missing or wordless text has no shingles, links
    with nothing and stays. Repeated rows return repeated rows. A row without doc_id has a component, and goes, only where it
    links with documents that have one. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = texts.mapInArrow(_sign, "doc_id long, set_id long, n_shingles long, signature binary, buckets array<long>").checkpoint()
    first = [F.first(c).alias(c) for c in ("n_shingles", "signature", "buckets")]
    classes = signed.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), *first).checkpoint()
    groups = (
        _candidate_groups(classes)
        .join(classes.select("set_id", "n_shingles", "signature"), "set_id")
        .groupBy("leader", "low", "high")
        .applyInArrow(_with_partner, "leader long, low long, high long, set_id long")
        .checkpoint()
    )

    # Only the texts of candidates are read again, one for each set.
    candidates = groups.select("set_id").distinct()
    read = classes.join(candidates, "set_id", "left_semi").select("set_id", F.coalesce("first_id", F.lit(-1)).alias("id"), "signature")
    again = likely_matches(texts.withColumn("id", F.coalesce("doc_id", F.lit(-1))), read, "id").drop("id")
    full = again.mapInArrow(_full_sets, "set_id long, shingles binary")
    full = full.join(candidates, "set_id", "left_semi").dropDuplicates(["set_id"]).join(read.drop("id"), "set_id")
    links = groups.join(full, "set_id").groupBy("leader", "low", "high").applyInArrow(_links, "u long, v long")

    names = [classes.select(F.col("set_id").alias(c), F.col("first_id").alias(f"first_{c}")) for c in ("u", "v")]
    linked = links.join(names[0], "u").join(names[1], "v").select(F.col("first_u").alias("u"), F.col("first_v").alias("v"))
    roots = smallest_reachable(linked)
    component = F.coalesce("root", "first_id").alias("component_id")
    named = classes.select("set_id", "first_id").join(roots, F.col("first_id") == F.col("node"), "left").select("set_id", component)
    # Wordless documents share a set id; they take part in no join.
    key = F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")
    found = signed.select("doc_id", "n_shingles", key).join(named, "set_id", "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document of the ``documents`` table, and which document of each stays."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
