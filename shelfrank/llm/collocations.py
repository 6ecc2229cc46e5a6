"""Phrase collocations of a corpus, counted by prefix-free parsing.

Phrases are counted exactly, each language by itself:

1. Parsing. A text is cut where its own words say so: before every pair of words whose hash is a multiple of TRIGGER.
   Equal passages are thus cut alike wherever they stand. Each chunk also carries the next four words, so every phrase
   of up to five words lies within a chunk. Equal chunks become one row of a dictionary with their number.
2. Counting. Phrases are counted in distinct chunks only, weighted by the chunk's number. A phrase counts where it
   begins among the chunk's own words; in the carried words it is left to the next chunk.
3. A phrase is as frequent as the bar only if each of its words and word pairs is. So words are counted first, then
   pairs of frequent words, then the phrases made of frequent pairs. These counts are by hash, and what they find is looked up in
   bit tables that let some others through and lose none. The last count, of the few phrases left, is by text and exact.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm import words
from shelfrank.sources.store import ensure_checkpoint_dir, shared_dir

MAX_WORDS = 5
TRIGGER = 32
MIN_COUNT = 100
TOP = 2000
# Bits per frequent key in the table that finds them, and the size at which the table stops growing (128 MB). A fuller
# table lets more rare phrases through to the exact count, which drops them.
BITS_PER_KEY = 32
MAX_BITS = 1 << 30
# Keys only tell which phrases may be frequent, so they are as short as a trillion different phrases allow.
KEY_BITS = 40
# Phrases are summed within a task over about this many words at a time.
BLOCK_BYTES = 4 << 20
BUCKETS = 64

BREAKS = b".,;:!?\n\x0b\x0c\r"
ALPHABET = words.Alphabet(True, b" \t" + BREAKS)
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(BREAKS)] = True


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, chunk, carried (how many words at its end belong to the next chunk) and its own number of words."""
    for batch in batches:
        langs = batch.column("lang")
        for first, block, offsets in words.grouped_texts(batch.column("text").to_pylist()):
            block = block.lower()
            starts, hashes = words.word_hashes(block, ALPHABET)
            if not len(starts):
                continue
            stops = words.word_stops(block, ALPHABET) + 1
            text_of = np.searchsorted(offsets, starts, "right") - 1
            begins = np.append(True, text_of[1:] != text_of[:-1])
            begins[:-1] |= (words.window_hashes(hashes, 2) % np.uint64(TRIGGER) == 0) & ~begins[1:]
            begins = np.flatnonzero(begins)
            ends = np.append(begins[1:], len(starts))
            text_ends = np.searchsorted(text_of, text_of[begins], "right")
            carried = np.minimum(MAX_WORDS - 1, text_ends - ends)
            low, high = starts[begins], stops[ends + carried - 1]
            yield pa.RecordBatch.from_arrays(
                [
                    langs.take(pa.array(first + text_of[begins])),
                    pa.array([block[a:b] for a, b in zip(low.tolist(), high.tolist(), strict=True)], pa.binary()).cast(pa.string()),
                    pa.array(carried.astype(np.int32)),
                    pa.array(ends - begins),
                ],
                names=["lang", "chunk", "carried", "n_words"],
            )


class _Block:
    """The words of some dictionary rows, and where phrases may begin."""

    def __init__(self, batch: pa.RecordBatch, first: int, block: bytes, offsets: np.ndarray):
        rows = slice(first, first + len(offsets))
        self.block = block
        self.starts, self.hashes = words.word_hashes(block, ALPHABET)
        self.chunk = np.searchsorted(offsets, self.starts, "right") - 1
        ends = np.searchsorted(self.chunk, np.arange(len(offsets)), "right")
        carried = batch.column("carried").to_numpy()[rows]
        self.own = np.arange(len(self.starts)) < (ends - carried)[self.chunk]
        self.weight = batch.column("n").to_numpy()[rows][self.chunk]
        breaks = np.cumsum(_IS_BREAK[np.frombuffer(block, np.uint8)])
        self.piece = breaks[self.starts]
        lang = batch.column("lang").dictionary_encode()
        codes = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in lang.dictionary.to_pylist()]
        self.lang_row = lang.indices.to_numpy()[rows][self.chunk]
        self.lang_hash = np.array(codes, np.uint64)[self.lang_row]

    def keys(self, width: int) -> np.ndarray:
        """One key for each language and phrase of ``width`` words, by the phrase's first word."""
        hashes = words.window_hashes(self.hashes, width)
        return words.mix(hashes ^ self.lang_hash[: len(hashes)]) >> np.uint64(64 - KEY_BITS)

    def whole(self, width: int) -> np.ndarray:
        """Whether the ``width`` words from each word on stand in one piece."""
        n = max(0, len(self.starts) - width + 1)
        return self.piece[:n] == self.piece[width - 1 :]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Block]]:
    for batch in batches:
        for part in words.grouped_texts(batch.column("chunk").to_pylist(), BLOCK_BYTES):
            yield batch, _Block(batch, *part)


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the place of one occurrence of each, and their total weights."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], order[first], np.add.reduceat(weights[order], first) if len(first) else weights


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the set behind a bit table: all of the set's, and a few others."""
    slot = keys & np.uint64(8 * len(bits) - 1)
    return (bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def bit_table(keys: DataFrame) -> np.ndarray:
    """Bit table of the column ``key``, built on the executors. Its size follows the number of keys up to MAX_BITS."""
    bits = min(MAX_BITS, 1 << max(15, (BITS_PER_KEY * keys.count()).bit_length()))
    slot = keys.select(F.col("key").bitwiseAND(F.lit(bits - 1)).alias("slot"))
    parts = slot.groupBy(F.expr("slot div 32768").alias("part")).agg(F.expr("bitmap_construct_agg(slot % 32768)").alias("bits"))
    table = np.zeros(bits // 8, np.uint8)
    for row in parts.collect():
        table[row.part * 4096 : (row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return table


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, one in _blocks(batches):
        keys, _, n = _summed(one.keys(1)[one.own], one.weight[one.own])
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])


def _pair_counts(frequent_words):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, one in _blocks(batches):
            known = may_hold(frequent_words.value, one.keys(1))
            at = np.flatnonzero(one.whole(2) & one.own[:-1] & known[:-1] & known[1:])
            keys, _, n = _summed(one.keys(2)[at], one.weight[at])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    return run


def _phrase_counts(frequent_words, frequent_pairs):
    """Counts of the phrases of three or more words that consist of frequent pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, one in _blocks(batches):
            word = may_hold(frequent_words.value, one.keys(1))
            pair = may_hold(frequent_pairs.value, one.keys(2)) & one.whole(2) & word[:-1] & word[1:]
            good = pair
            for width in range(3, MAX_WORDS + 1):
                good = good[:-1] & pair[width - 2 :]
                at = np.flatnonzero(good & one.own[: len(good)])
                keys, _, n = _summed(one.keys(width)[at], one.weight[at])
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    return run


def _named_counts(*frequent):
    """lang, phrase, its number of words and count, of phrases that may be frequent. ``frequent`` has the bit tables of words,
    pairs and longer phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, one in _blocks(batches):
            langs = batch.column("lang").dictionary_encode().dictionary
            stops = words.word_stops(one.block, ALPHABET) + 1
            for width in range(1, MAX_WORDS + 1):
                keys = one.keys(width)
                at = np.flatnonzero(may_hold(frequent[min(width, 3) - 1].value, keys) & one.whole(width) & one.own[: len(keys)])
                _, first, n = _summed(keys[at], one.weight[at])
                at = at[first]
                spans = zip(one.starts[at].tolist(), stops[at + width - 1].tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        langs.take(pa.array(one.lang_row[at])),
                        pa.array([b" ".join(one.block[a:b].split()) for a, b in spans], pa.binary()).cast(pa.string()),
                        pa.array(np.full(len(at), width, np.int32)),
                        pa.array(n),
                    ],
                    names=["lang", "phrase", "n_words", "f"],
                )

    return run


def parse(docs: DataFrame) -> DataFrame:
    """The dictionary of ``docs`` (text, lang): lang, chunk, carried, n_words and n, the number of times it was parsed."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    chunks = texts.mapInArrow(_chunks, "lang string, chunk string, carried int, n_words long")
    return chunks.groupBy("lang", "chunk", "carried").agg(F.first("n_words").alias("n_words"), F.count("*").alias("n"))


def frequent_phrases(dictionary: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """lang, phrase, n_words and f of every word and phrase of up to five words that occurs ``min_count`` times."""
    context = dictionary.sparkSession.sparkContext

    def frequent(counter):
        """Broadcast bit table of the keys that ``counter`` finds often enough."""
        counts = dictionary.mapInArrow(counter, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        return context.broadcast(bit_table(counts.filter(F.col("n") >= min_count).select("key").checkpoint()))

    common_words = frequent(_word_counts)
    common_pairs = frequent(_pair_counts(common_words))
    common_phrases = frequent(_phrase_counts(common_words, common_pairs))
    counter = _named_counts(common_words, common_pairs, common_phrases)
    counted = dictionary.mapInArrow(counter, "lang string, phrase string, n_words int, f long")
    return counted.groupBy("lang", "phrase", "n_words").agg(F.sum("f").alias("f")).filter(F.col("f") >= min_count)


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Score every phrase of two or more words by its weakest cut, and drop those that a longer one makes needless.

    A cut into a first part (l times in the corpus) and a rest (r times) gives floor(1000 * a * n / (l * r)). A phrase is needless
    when it stands in a longer one that is as frequent; one word more is enough to look at, as frequency only falls with length.
    """
    several = phrases.filter("n_words > 1").withColumnRenamed("f", "a")
    parts = F.split("phrase", " ")
    cuts = several.select("lang", "phrase", "a", parts.alias("w"), F.explode(F.expr("sequence(1, n_words - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.concat_ws(" ", F.expr("slice(w, 1, k)")).alias("head"),
        F.concat_ws(" ", F.expr("slice(w, k + 1, size(w) - k)")).alias("tail"),
    )
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    exact = "(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"
    best = (
        cuts.join(heads, ["lang", "head"])
        .join(tails, ["lang", "tail"])
        .join(totals, "lang")
        .withColumn("score", F.expr(exact))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    longer = several.filter("n_words > 2").select(
        "lang", "a", F.explode(F.array(F.expr("slice(split(phrase, ' '), 1, n_words - 1)"), F.expr("slice(split(phrase, ' '), 2, n_words - 1)"))).alias("w")
    )
    longer = longer.groupBy("lang", F.concat_ws(" ", "w").alias("phrase")).agg(F.max("a").alias("in_longer"))
    return (
        best.join(longer, ["lang", "phrase"], "left")
        .filter("in_longer is null or in_longer < a")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to five words of each language of ``docs`` (text, lang; other columns are ignored).

    Returns lang, rank, phrase, a (its count), l and r (counts of the two parts of its weakest cut), n (words of the language) and
    score. Texts read in lower case (A-Z only); a phrase does not reach over ``. , ; : ! ?`` or a line end. Ties go to the
    more frequent phrase, then to the first in byte order. Repeated rows count each time. A missing text is empty, a missing
    language is ``und``; an empty table, or one without a phrase frequent enough, gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    path = f"{shared_dir(spark)}/phrase-dictionary-{uuid.uuid4().hex}"
    parse(docs).write.parquet(path)
    dictionary = spark.read.parquet(path)
    phrases = frequent_phrases(dictionary, min_count).checkpoint()
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("n_words") * F.col("n")).alias("n"))
    # Only the best of every bucket can be among the best of their language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(BUCKETS))
    found = scored(phrases, totals).withColumn("place", F.row_number().over(Window.partitionBy("lang", bucket).orderBy(*order)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return found.filter(F.col("place") <= top).withColumn("rank", rank).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 2000 phrases of each language of the ``documents`` table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
