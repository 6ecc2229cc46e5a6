"""Judge text quality by its perplexity under a word model of trusted text.

The model is an interpolated modified Kneser-Ney model of word pairs, counted in all texts that labels mark as good. Its
table of weights grows with the text counted, so it stays distributed: the weights of the most frequent words and
pairs travel to the scoring tasks, and what remains of each document is joined with the table.

The log probability of a word w behind v is a sum of weights, each of which belongs to one key:

    log p(w | v) = log(unknown) + weight(w) + weight(v as a context) + weight(v w)

Words are hashed to 32 bits. A pair's key holds both numbers, that of a word alone or of a context alone has zeros for the other
one. A key without an entry weighs nothing. Pairs and words seen in one place only are discounted in full and need no entry, so a text's
score is the sum over the keys that it shares with the table.

A text is kept if its perplexity is at most a limit of its language. The limit lies above a high quantile of
trusted texts that took no part in the counts. Short texts vary more, so they are scored as if they
began with a stretch of average text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import words
from shelfrank.operators.skew import join_bounded
from shelfrank.sources.store import ensure_checkpoint_dir, shared_dir

# One trusted text in this many is left out of the counts and sets the limits.
HELD_OUT = 3
QUANTILE = 0.98
# The limit leaves this multiple of the spread between the median and the quantile above the quantile.
MARGIN = 1.5
MIN_LANGUAGE_TEXTS = 30
AVERAGE_STRETCH = 20
# The most frequent keys, whose weights every scoring task holds. The rest of the table is joined.
COMMON_KEYS = 2_000_000


def _written(table: DataFrame, name: str) -> DataFrame:
    """``table`` as stored in the shared folder, so that later steps and lost executors don't compute it again."""
    path = f"{shared_dir(table.sparkSession)}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


_WORD, _BEFORE = 0xFFFFFFFF, -0x100000000  # the bits of a key that hold a word and the word before it


def _in_table(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set; _bit_table() sets them."""
    slot = (keys ^ keys >> np.uint64(35)) & np.uint64(64 * len(table) - 1)
    return table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) > 0


def _worded_texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, number of texts, word numbers, text of each word, places of words that follow another) by block."""
    for first, block, offsets in words.grouped_texts(batch.column("text").to_pylist()):
        starts, hashes = words.word_hashes(block, words.EXACT)
        text = np.searchsorted(offsets, starts, side="right") - 1
        yield first, len(offsets), np.maximum(hashes >> np.uint64(32), 1), text, 1 + np.flatnonzero(text[1:] == text[:-1])


def _pair_keys(numbers: np.ndarray, later: np.ndarray) -> np.ndarray:
    return numbers[later - 1] << np.uint64(32) | numbers[later]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, numbers, _, later in _worded_texts(batch):
            yield pa.RecordBatch.from_arrays([pa.array(_pair_keys(numbers, later).view(np.int64))], names=["key"])


def count_pairs(texts: DataFrame) -> DataFrame:
    """Counts of two or more in the column ``text``: (key, n).

    The key of a pair has its number of places, that of a word the number of different words before it, that of a context its
    number of places before a word. Key 0 has the number of different pairs.
    """
    pairs = texts.select(F.col("text").cast("string")).mapInArrow(_pairs, "key long").groupBy("key").agg(F.count("*").alias("n"))
    word, before = F.col("key").bitwiseAND(F.lit(_WORD)), F.col("key").bitwiseAND(F.lit(_BEFORE))
    one = F.lit(1).cast("long")
    rows = [F.struct(key.alias("key"), n.alias("n")) for key, n in ((F.col("key"), F.col("n")), (word, one), (before, F.col("n")), (F.lit(0).cast("long"), one))]
    parts = F.inline(F.when(F.col("n") > 1, F.array(*rows)).otherwise(F.array(*rows[1:])))
    return pairs.select(parts).groupBy("key").agg(F.sum("n").alias("n")).filter("n > 1")


def discounts(n_once: float, n_twice: float, n_thrice: float, n_four_times: float) -> list[float]:
    """What is taken off counts of 1, 2 and more: all of a single one, the modified Kneser-Ney discounts of others."""
    share = n_once / max(1, n_once + 2 * n_twice)
    two = 2 - 3 * share * n_thrice / max(1, n_twice)
    more = 3 - 4 * share * n_four_times / max(1, n_thrice)
    return [1.0, min(max(two, 0.0), 2.0), min(max(more, 0.0), 3.0)]


@dataclass
class WordModel:
    weights: DataFrame  # key, weight, n
    log_unknown: float  # log probability of a word without any entry


def train(texts: DataFrame) -> WordModel:
    """Fit the model to the column ``text``."""
    counts = _written(
        count_pairs(texts).select("key", F.col("key").bitwiseAND(F.lit(_BEFORE)).alias("before"), F.col("key").bitwiseAND(F.lit(_WORD)).alias("word"), "n"),
        "word-pairs",
    )
    kind = F.when(F.col("key") == 0, "pairs_total").when(F.col("before") == 0, "words").otherwise("pairs")
    sizes = {
        (r.kind, r.size): r
        for r in counts.filter("word <> 0 or before = 0")
        .groupBy(kind.alias("kind"), F.least("n", F.lit(5)).alias("size"))
        .agg(F.count("*").alias("rows"), F.sum("n").alias("sum"))
        .collect()
    }
    total = sum(r.sum for (k, _), r in sizes.items() if k == "pairs_total")
    rows = lambda k: [sizes[k, i]["rows"] if (k, i) in sizes else 0 for i in (2, 3, 4, 5)]
    # Of the different pairs, those not in the table were seen once; so were words not behind several others.
    pair_off = discounts(total - sum(rows("pairs")), *rows("pairs")[:3])
    single_words = total - sum(r.sum for (k, _), r in sizes.items() if k == "words")
    word_off = discounts(single_words, *rows("words")[:3])

    def left(off: list[float]) -> Column:
        return F.col("n") - F.when(F.col("n") == 2, off[1]).otherwise(off[2])

    of_words = counts.filter("before = 0 and word <> 0").select("word", "n", (left(word_off) / max(1, total)).alias("share"))
    n_words = rows("words")
    kept = sum(r.sum for (k, _), r in sizes.items() if k == "words") - n_words[0] * word_off[1] - sum(n_words[1:]) * word_off[2]
    unknown = (1 - kept / max(1, total)) / (single_words + sum(n_words) + 1)

    pairs = counts.filter("before <> 0 and word <> 0").select("key", "before", "word", "n", left(pair_off).alias("left"))
    contexts = (
        pairs.groupBy("before").agg(F.sum("left").alias("kept"))
        .join(counts.filter("before <> 0 and word = 0").select("before", F.col("n").alias("places")), "before")
        .withColumn("passed_on", 1 - F.col("kept") / F.col("places"))
    )
    alone = F.col("passed_on") * (F.coalesce("share", F.lit(0.0)) + unknown)
    weights = (
        of_words.select(F.col("word").alias("key"), F.log((F.col("share") + unknown) / unknown).alias("weight"), "n")
        .unionByName(contexts.select(F.col("before").alias("key"), F.log("passed_on").alias("weight"), F.col("places").alias("n")))
        .unionByName(
            pairs.join(contexts.select("before", "places", "passed_on"), "before")
            .join(of_words.select("word", "share"), "word", "left")
            .select("key", F.log((alone + F.col("left") / F.col("places")) / alone).alias("weight"), "n")
        )
    )
    return WordModel(_written(weights.select("key", F.col("weight").cast("float"), "n"), "word-weights"), float(np.log(unknown)))


def _bit_table(weights: DataFrame) -> np.ndarray:
    """A filter of 32 to 64 bits a key, rounded to a power of two and at most 2^27 bits, in numbers of 64 bits each."""
    n_bits = 1 << min(27, max(6, (32 * weights.count()).bit_length()))
    slot = f"((key ^ shiftrightunsigned(key, 35)) & {n_bits - 1})"
    cells = weights.groupBy(F.expr(f"shiftright({slot}, 6)").alias("cell")).agg(F.expr(f"bit_or(shiftleft(1L, cast({slot} & 63 as int)))").alias("bits"))
    found, table = cells.toArrow(), np.zeros(n_bits // 64, np.uint64)
    table[found.column("cell").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _known_keys(table: tuple[np.ndarray, np.ndarray, np.ndarray], batch: pa.RecordBatch):
    """(first text, words of each text, sum of its common weights, its other keys in the table, their texts) by block."""
    bits, keys, weights = table
    for first, n_texts, numbers, text, later in _worded_texts(batch):
        own = np.concatenate([numbers, numbers[later - 1] << np.uint64(32), _pair_keys(numbers, later)])
        place = np.concatenate([text, text[later], text[later]])
        known = _in_table(own, bits)
        own, place = own[known].view(np.int64), place[known]
        at = np.searchsorted(keys, own)
        common = (at < len(keys)) & (np.append(keys, 0)[at] == own)
        sums = np.bincount(place[common], weights[at[common]], minlength=n_texts)
        yield first, np.bincount(text, minlength=n_texts), sums, own[~common], place[~common]


def score(docs: DataFrame, model: WordModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): doc_id, row_key, lang, n_words and the log probability of its words."""
    common = model.weights.orderBy(F.desc("n"), "key").limit(COMMON_KEYS).select("key", "weight").toArrow().sort_by("key")
    shared = docs.sparkSession.sparkContext.broadcast(
        (_bit_table(model.weights), common.column("key").to_numpy(), np.append(common.column("weight").to_numpy(), 0))
    )

    def common_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n_words, sums, _, _ in _known_keys(shared.value, batch):
                columns = [batch.column(c).slice(first, len(n_words)) for c in ("doc_id", "row_key", "lang")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(n_words), pa.array(sums.astype(np.float64))], names=["doc_id", "row_key", "lang", "n_words", "common"]
                )

    def rare_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, _, keys, place in _known_keys(shared.value, batch):
                yield pa.RecordBatch.from_arrays([batch.column("row_key").take(pa.array(place + first)), pa.array(keys)], names=["row_key", "key"])

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("doc_id", F.col("text").cast("string")).alias("row_key"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        F.col("text").cast("string"),
    )
    found = texts.mapInArrow(common_part, "doc_id long, row_key long, lang string, n_words long, common double").checkpoint()
    # Repeated rows share a row key, and with it the sum of their rare weights.
    others = (
        texts.select("row_key", "text").mapInArrow(rare_keys, "row_key long, key long")
        .join(model.weights.select("key", "weight"), "key").groupBy("row_key").agg(F.sum("weight").alias("others"))
        .join(found.groupBy("row_key").agg(F.count("*").alias("copies")), "row_key")
    )
    total = F.col("common") + F.coalesce(F.col("others") / F.col("copies"), F.lit(0.0)) + F.col("n_words") * model.log_unknown
    return found.join(others, "row_key", "left").select("doc_id", "row_key", "lang", "n_words", total.alias("log_probability"))


def _limit(values) -> Column:
    middle, high = F.percentile_approx(values, 0.5, 10_000), F.percentile_approx(values, QUANTILE, 10_000)
    return high + MARGIN * (high - middle)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality verdict of every row of ``docs`` (doc_id, text, lang; other columns are ignored).

    ``labels`` holds doc_id, quality and toxic; texts with quality 1 that are not toxic are trusted. Returns doc_id, row_key (a
    hash of id and text), lang, log_perplexity, its limit and kept. A language with few trusted texts, or
    a missing one, has the limit of all languages together. Missing and empty texts count as average and stay; without
    any trusted text everything stays. Repeated rows return repeated rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    trusted = labels.filter("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long")).distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    counted = join_bounded(docs.select(F.col("doc_id").cast("long"), "text").filter(~held_out), trusted, ["doc_id"], "left_semi")
    sums = score(docs, train(counted)).checkpoint()

    known = sums.filter(held_out).join(trusted, "doc_id", "left_semi")
    average = known.agg(F.sum("log_probability") / F.nullif(F.sum("n_words"), F.lit(0))).first()[0] or 0.0
    perplexity = -(F.col("log_probability") + AVERAGE_STRETCH * average) / (F.col("n_words") + AVERAGE_STRETCH)
    scores, known = (t.withColumn("log_perplexity", perplexity) for t in (sums, known))
    limits = known.groupBy("lang").agg(_limit("log_perplexity").alias("own_limit"), F.count("*").alias("n")).filter(F.col("n") >= MIN_LANGUAGE_TEXTS)
    general = known.agg(_limit("log_perplexity")).first()[0]
    limit = F.coalesce("own_limit", F.lit(general).cast("double"))
    return join_bounded(scores, limits, ["lang"], "left").select(
        "doc_id", "row_key", "lang", "log_perplexity", limit.alias("limit"), F.coalesce(F.col("log_perplexity") <= limit, F.lit(True)).alias("kept")
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` that the quality verdict keeps, with all their columns."""
    rejected = judge_quality(docs, labels).filter("not kept").select("row_key").distinct()
    keyed = docs.select(F.struct("*").alias("document"), F.xxhash64(F.col("doc_id"), F.col("text").cast("string")).alias("row_key"))
    return keyed.join(rejected, "row_key", "left_anti").select("document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document of the ``documents`` table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), labels).drop("row_key")
