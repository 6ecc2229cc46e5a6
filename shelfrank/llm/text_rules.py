"""Rule-based text filter: plain counts, and how far a text's make-up lies from its language.

The counts catch short and repetitive texts. Beyond them, two histograms of each text are compared with references of
its language: how often each class of character occurs, and how often the language's most common words
do. The measure is the Jensen-Shannon distance. References are summed over all texts; short texts
are not compared, since their histograms say little. How far is too far follows from trusted texts where there are some: the
limits are high quantiles of their distances within each language, so good text passes whatever its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm import words
from shelfrank.sources.store import ensure_checkpoint_dir

MIN_TEXT_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
# Common words of a language: the COMMON_WORDS most frequent ones. A task reports words above a share
# of its text; any word above that share overall is above it in some task.
COMMON_WORDS, MIN_SHARE = 30, 0.002
# Guards: characters and words that a text needs before its histograms are compared.
MIN_CHARACTERS, MIN_COMPARED_WORDS = 200, 50
# Texts are rejected with a distance beyond this quantile of their language's trusted texts, or without any, of all its texts that
# pass the counts.
TRUSTED_QUANTILE, DISTANCE_QUANTILE = 0.995, 0.95
# Languages with a reference of their own, most texts first; the limit bounds the broadcast references.
MAX_LANGUAGES = 1000

# Character classes by byte: lower case, upper case, digit, white space, sentence punctuation, other ASCII, beyond ASCII.
_CLASS = np.full(256, 6, np.int64)
_CLASS[:128] = 5
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[list(words.SPACES)] = 3
_CLASS[list(b".,;:?!'\"()-")] = 4
N_CLASSES = 7
_WORDS = words.Alphabet(True, words.SPACES + words.PUNCTUATION)


def _blocks(batch: pa.RecordBatch):
    """(first text, block, byte offsets, text of each byte) for the texts of a batch."""
    for first, block, offsets in words.grouped_texts(batch.column("text").to_pylist()):
        yield first, block, offsets, np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(block))))


def _reference_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, word or null, class or null, n): character counts and frequent words of a task."""
    classes: dict[str, np.ndarray] = {}
    frequent: dict[str, dict[int, int]] = {}
    totals: dict[str, int] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for first, block, offsets, owner in _blocks(batch):
            raw = np.frombuffer(block, np.uint8)
            starts, hashes = words.word_hashes(block, _WORDS)
            mine = langs[first : first + len(offsets)]
            for lang in set(mine):
                texts = mine == lang
                classes[lang] = classes.get(lang, 0) + np.bincount(_CLASS[raw[texts[owner]]], minlength=N_CLASSES)
                own = hashes[texts[owner[starts]]] if len(starts) else hashes
                totals[lang] = totals.get(lang, 0) + len(own)
                values, n = np.unique(own, return_counts=True)
                counts = frequent.setdefault(lang, {})
                for i in np.flatnonzero(n > len(own) * MIN_SHARE / 4):
                    counts[int(values[i])] = counts.get(int(values[i]), 0) + int(n[i])
    rows = [(lang, None, k, int(n)) for lang, own in classes.items() for k, n in enumerate(own)]
    rows += [(lang, None, N_CLASSES, n) for lang, n in totals.items()]
    rows += [(lang, int(np.uint64(w).view(np.int64)), None, n) for lang, own in frequent.items() for w, n in own.items()]
    columns = list(zip(*rows, strict=True)) or [()] * 4
    types = (pa.string(), pa.int64(), pa.int32(), pa.int64())
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["lang", "word", "kind", "n"])


def _references(texts: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By language: character shares, sorted common words, and their shares followed by that of all other words."""
    sums = texts.select("lang", "text").mapInArrow(_reference_counts, "lang string, word long, kind int, n long").groupBy("lang", "word", "kind").agg(F.sum("n").alias("n"))
    largest = sums.filter(F.col("kind") == N_CLASSES).orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES).select("lang")
    place = F.row_number().over(Window.partitionBy("lang", F.col("word").isNull()).orderBy(F.desc("n"), "word", "kind"))
    kept = sums.withColumn("place", place).filter(F.col("word").isNull() | (F.col("place") <= COMMON_WORDS))
    out: dict[str, list] = {}
    for row in kept.join(F.broadcast(largest), "lang", "left_semi").collect():
        out.setdefault(row.lang, []).append(row)
    found = {}
    for lang, rows in out.items():
        characters = np.zeros(N_CLASSES + 1)
        for row in rows:
            if row.word is None:
                characters[row.kind] = row.n
        common = sorted((int(np.int64(r.word).view(np.uint64)), r.n) for r in rows if r.word is not None)
        counts = np.array([n for _, n in common], float)
        shares = np.append(counts, max(0.0, characters[N_CLASSES] - counts.sum())) / max(1.0, characters[N_CLASSES])
        found[lang] = (characters[:N_CLASSES] / max(1.0, characters[:N_CLASSES].sum()), np.array([w for w, _ in common], np.uint64), shares)
    return found


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts from a reference distribution."""
    share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (share + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(p > 0, p * np.log2(p / middle), 0.0).sum(axis=1) for p in (share, np.broadcast_to(reference, share.shape))]
    return np.sqrt(np.clip(sum(parts) / 2, 0, 1))


def _repeated_words(starts: np.ndarray, hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Words of each text within a window of five words that the text holds twice or more."""
    window = words.window_hashes(hashes, WINDOW)
    at = np.flatnonzero(text[: len(window)] == text[WINDOW - 1 :]) if len(window) else np.empty(0, np.int64)
    keyed = words.mix(window[at] + words.mix(text[at].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keyed)
    same = keyed[order][1:] == keyed[order][:-1]
    again = at[order[np.append(False, same) | np.append(same, False)]] if len(at) else at
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW, -1) if len(again) else None
    return np.bincount(text[np.cumsum(covered[:-1]) > 0], minlength=n_texts)


def _repeated_lines(text: str) -> int:
    lines = text.split("\n")
    if len(lines) == len(set(lines)):
        return 0
    lines = [line for line in lines if line.strip(words.SPACES.decode())]
    return len(lines) - len(set(lines))


def apply_rules(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (doc_id, text, lang; other columns are ignored).

    ``labels`` (doc_id, quality, toxic) may name trusted texts: those of quality 1 that are not toxic.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, the two distances
    (null where a guard or a missing reference prevents the comparison) and kept. A missing text has no
    words. A missing language is one of its own. Repeated rows return repeated rows. A language with fewer than 20 texts
    and no trusted one loses none to its distances.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.col("text").cast("string")
    )
    shared = docs.sparkSession.sparkContext.broadcast(_references(texts))
    spaces = words.SPACES.decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = [t or "" for t in batch.column("text").to_pylist()]
            langs = np.array(batch.column("lang").to_pylist(), object)
            n_words, repeated = np.zeros(len(strings), np.int64), np.zeros(len(strings), np.int64)
            by_class, by_word = np.full(len(strings), np.nan), np.full(len(strings), np.nan)
            for first, block, offsets, owner in _blocks(batch):
                m, rows = len(offsets), slice(first, first + len(offsets))
                starts, hashes = words.word_hashes(block, words.EXACT)
                text = np.searchsorted(offsets, starts, side="right") - 1
                n_words[rows] = np.bincount(text, minlength=m)
                repeated[rows] = _repeated_words(starts, hashes, text, m)
                characters = np.bincount(owner * N_CLASSES + _CLASS[np.frombuffer(block, np.uint8)], minlength=m * N_CLASSES).reshape(m, -1)
                starts, hashes = words.word_hashes(block, _WORDS)
                text = np.searchsorted(offsets, starts, side="right") - 1
                for lang in set(langs[rows]) & set(shared.value):
                    character_shares, common, word_shares = shared.value[lang]
                    mine = np.flatnonzero(langs[rows] == lang)
                    by_class[first + mine] = distance(characters[mine], character_shares)
                    place = np.minimum(np.searchsorted(common, hashes), max(0, len(common) - 1))
                    place = np.where(common[place] == hashes, place, len(common)) if len(common) else np.zeros(len(hashes), np.int64)
                    counts = np.bincount(text * (len(common) + 1) + place, minlength=m * (len(common) + 1)).reshape(m, -1)
                    by_word[first + mine] = distance(counts[mine], word_shares)
                by_class[rows][characters.sum(axis=1) < MIN_CHARACTERS] = np.nan
            by_word[n_words < MIN_COMPARED_WORDS] = np.nan
            failed = (n_words < MIN_TEXT_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            columns = {
                "lang": batch.column("lang"),
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(n_words),
                "word_chars": pa.array([len(t) - sum(map(t.count, spaces)) for t in strings], pa.int64()),
                "n_symbols": pa.array([sum(map(t.count, SYMBOLS)) for t in strings], pa.int64()),
                "n_dup_lines": pa.array([_repeated_lines(t) for t in strings], pa.int64()),
                "n_repeat_words": pa.array(repeated),
                "base_failed": pa.array(failed),
                "character_distance": pa.array(by_class, from_pandas=True),
                "word_distance": pa.array(by_word, from_pandas=True),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    measured = texts.mapInArrow(
        run,
        "lang string, doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, character_distance double, word_distance double",
    ).checkpoint()  # read twice: for the limits and for the verdict
    distances = ("character_distance", "word_distance")
    compared = measured.filter(~F.col("base_failed") & F.coalesce(*distances).isNotNull())
    trusted = F.lit(False)
    if labels is not None:
        good = labels.filter("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long").alias("good_id")).distinct()
        compared, trusted = compared.join(good, F.col("doc_id") == F.col("good_id"), "left"), F.col("good_id").isNotNull()

    def limit(c: str) -> Column:
        own = F.percentile_approx(F.when(trusted, F.col(c)), TRUSTED_QUANTILE, 10_000)
        return F.coalesce(own, F.percentile_approx(c, DISTANCE_QUANTILE)).alias(f"{c}_limit")

    # At most MAX_LANGUAGES rows, as other languages have no distances.
    limits = compared.groupBy("lang").agg(*map(limit, distances))
    far = [F.coalesce(F.col(c) > F.col(f"{c}_limit"), F.lit(False)) for c in distances]
    kept = ~F.col("base_failed") & ~far[0] & ~far[1]
    return measured.join(F.broadcast(limits), "lang", "left").withColumn("kept", kept).drop("lang", *(f"{c}_limit" for c in distances))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document of the ``documents`` table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return apply_rules(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)
