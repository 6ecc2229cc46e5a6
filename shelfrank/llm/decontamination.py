"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed placeholders. Windows of a template are
hashed and joined with those of the benchmark items. Where windows of one item match at one alignment, the
placeholder values are compared: an item's value should stand for the same document value each time. Enough different windows of an
item make a leak if they are consistent, or if they are half of the item: equal values of an item may differ in a copy.

Short items, and those of little else than placeholders, have no window that tells them from other texts. They are
found where all their words stand in a row, unchanged but for case and punctuation.

Only windows that may match leave the first step. They pass a bit table of fixed size that is built from the benchmark, so the
join receives few others however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import words

WINDOW = 8
# A window needs this many words that are no placeholders.
MIN_LITERALS = 4
# A leak has this many matching windows, and this share of the item's windows.
MIN_WINDOWS, MIN_SHARE = 3, 0.3
# From this share on, values need not be consistent.
SURE_SHARE = 0.5
# The filter of benchmark windows has at most 2^26 bits.
FILTER_BITS = 26
# Units of measurement that stand behind a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l liter liters litre litres "
    "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro "
    "euros percent degrees watts volts joules meters metres kilometers grams kilograms"
).split()

_WORDS = words.Alphabet(True, words.SPACES + words.PUNCTUATION)
_DIGIT, _UPPER = (np.isin(np.arange(256), list(c)) for c in (b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_ENDS = np.isin(np.arange(256), list(b".!?:\n"))
_UNIT_HASHES = np.sort(words.word_hashes(" ".join(UNITS).encode(), _WORDS)[1])
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))


def template(block: bytes, starts: np.ndarray, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words of a block, given the start, hash and text index of its words: hash or placeholder, value behind a
    placeholder (else 0), and text index.

    A number is a word that begins with a digit, a name one that begins with a capital within a sentence, a unit one
    of UNITS behind a number. Neighbouring numbers are one placeholder, as are neighbouring names.
    """
    if not len(starts):
        return hashes, hashes, text
    raw = np.frombuffer(block, np.uint8)
    ends = np.cumsum(_ENDS[raw])[starts]
    inside = np.append(False, (ends[1:] == ends[:-1]) & (text[1:] == text[:-1]))
    kind = np.zeros(len(starts), np.uint64)
    kind[_UPPER[raw[starts]] & inside] = NAME
    kind[_DIGIT[raw[starts]]] = NUMBER
    behind_number = np.append(False, (kind[:-1] == NUMBER) & (text[1:] == text[:-1]))
    kind[behind_number & np.isin(hashes, _UNIT_HASHES)] = UNIT
    goes_on = np.append(False, (kind[1:] == kind[:-1]) & (kind[1:] > 0) & (text[1:] == text[:-1]))
    first = np.flatnonzero(~goes_on)
    values = np.add.reduceat(np.where(kind > 0, hashes, np.uint64(0)), first)
    return np.where(kind > 0, kind, hashes)[first], values, text[first]


def _may_match(window: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slot = (window >> np.uint64(65 - (8 * len(bits)).bit_length())).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


def _whole_texts(hashes: np.ndarray, bounds: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of words, text index, hash) of each given text as a whole."""
    for i in texts:
        own = hashes[bounds[i] : bounds[i + 1]]
        if len(own):
            yield len(own), np.array([i]), words.span_hashes(own, len(own))


def _spans(hashes: np.ndarray, text: np.ndarray, lengths: list[int], bits: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of words, text indexes, hashes) of the runs of ``lengths`` words whose bit is set, once for each text."""
    for n in lengths:
        span = words.span_hashes(hashes, n)
        if len(span):
            at = np.flatnonzero((text[: len(span)] == text[n - 1 :]) & _may_match(span, bits))
            owner, span = np.unique(np.stack((text[at].astype(np.uint64), span[at])), axis=1)
            yield n, owner.astype(np.int64), span


def _windows(bits: np.ndarray | None, lengths: list[int] | None = None):
    """Template windows (id, at, window, slots, n_words) of texts, n_words being 0. Without ``bits``, a text that has none is one window
    of its n_words words, at -1 and without slots. With ``bits``, only windows whose bit is set, also those of ``lengths`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")

            def rows(text, at, window, slots, n_words, ids=ids):
                width = slots.shape[1]
                columns = {
                    "id": ids.take(pa.array(text)),
                    "at": pa.array(at.astype(np.int64)),
                    "window": pa.array(window.view(np.int64)),
                    "slots": pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * width, pa.int32()), pa.array(slots.ravel())),
                    "n_words": pa.array(np.full(len(at), n_words, np.int32)),
                }
                return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

            for first, block, offsets in words.grouped_texts(batch.column("text").to_pylist()):
                starts, plain = words.word_hashes(block, _WORDS)
                owner = np.searchsorted(offsets, starts, side="right") - 1
                hashes, values, text = template(block, starts, plain, owner)
                window = words.window_hashes(hashes, WINDOW)
                literals = np.convolve(values == 0, np.ones(WINDOW, np.int64), "valid") if len(window) else window
                good = (text[: len(window)] == text[WINDOW - 1 :][: len(window)]) & (literals >= MIN_LITERALS)
                if bits is None:
                    bounds = np.searchsorted(owner, np.arange(len(offsets) + 1))
                    whole = _whole_texts(plain, bounds, np.setdiff1d(np.arange(len(offsets)), text[: len(window)][good]))
                else:
                    good &= _may_match(window, bits)
                    whole = _spans(plain, owner, lengths, bits)
                for n, mine, span in whole:
                    yield rows(mine + first, np.full(len(mine), -1), span, np.empty((len(mine), 0), np.int64), n)
                at = np.flatnonzero(good)
                if len(at):
                    begins = np.searchsorted(text, np.arange(len(offsets)))
                    slots = values[at[:, None] + np.arange(WINDOW)].view(np.int64)
                    yield rows(text[at] + first, at - begins[text[at]], window[at], slots, 0)

    return run


_SCHEMA = "id long, at long, window long, slots array<long>, n_words int"


def _bit_table(windows: DataFrame) -> np.ndarray:
    """One bit per possible value of a window's first bits, 64 to 128 bits for each window found; at most 2^FILTER_BITS numbers reach the driver."""
    slots = windows.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("slot")).distinct().toArrow().column("slot").to_numpy()
    width = min(FILTER_BITS, max(10, (64 * len(slots)).bit_length()))
    slots = slots >> (FILTER_BITS - width)
    bits = np.zeros((1 << width) // 8, np.uint8)
    np.bitwise_or.at(bits, slots >> 3, np.uint8(1) << (slots & 7).astype(np.uint8))
    return bits


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in ``docs`` (doc_id, text). ``benchmark`` holds item_id and text; other columns are ignored.

    Returns one row per document and item: doc_id, item_id, n_windows and share of the item's windows found, and changed: whether a
    number, name or unit differs. An item without a usable window is found as an unchanged copy only; if it is a single word,
    every document with that word holds it. Texts without words match nothing. Rows that repeat an id count as one text.
    """
    items = benchmark.selectExpr("cast(item_id as long) id", "cast(text as string) text").distinct().mapInArrow(_windows(None), _SCHEMA)
    bits = docs.sparkSession.sparkContext.broadcast(_bit_table(items))
    lengths = [r.n_words for r in items.filter("n_words > 0").select("n_words").distinct().collect()]

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _windows(bits.value, lengths)(batches)

    found = docs.selectExpr("cast(doc_id as long) id", "cast(text as string) text").mapInArrow(possible, _SCHEMA)
    sizes = items.groupBy(F.col("id").alias("item_id")).agg(F.count_distinct("at").alias("n_item"))
    item = items.select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "window", "n_words", F.col("slots").alias("item_slots")).distinct()
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p.item_slots != 0)
    aligned = (
        found.join(item, ["window", "n_words"])
        .groupBy(F.col("id").alias("doc_id"), "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(
            F.collect_set("item_at").alias("places"),  # at most the windows of one item
            F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),  # at most the slots of one item
        )
    )
    values = F.transform("pairs", lambda p: p.item_slots)
    consistent = F.size(F.array_distinct(values)) == F.size("pairs")
    return (
        aligned.join(sizes, "item_id")
        .filter(consistent | (F.size("places") >= SURE_SHARE * F.col("n_item")))
        .groupBy("doc_id", "item_id", "n_item")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("long").alias("n_windows"),
            F.bool_or(F.exists("pairs", lambda p: p.item_slots != p.slots)).alias("changed"),
        )
        .withColumn("share", F.col("n_windows") / F.col("n_item"))
        .filter((F.col("n_windows") >= F.least(F.lit(MIN_WINDOWS), "n_item")) & (F.col("share") >= MIN_SHARE))
        .select("doc_id", "item_id", "n_windows", "share", "changed")
    )


def remove_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` in which no benchmark item was found, with all their columns. Rows without doc_id stay."""
    leaking = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(leaking, docs["doc_id"] == leaking["_leaking"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
