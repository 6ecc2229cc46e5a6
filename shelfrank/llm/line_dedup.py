"""Remove lines that repeat across documents, found by overlapping windows of three lines.

Each run of three consecutive lines is hashed. Where a window occurs more than once in all documents, the
first occurrence stays (smallest doc_id, then position); the later ones are removed together, so
overlapping windows take out a whole passage and keep a line that only shares its neighbours.

Prose often keeps a whole passage in one physical line. Such lines are wrapped at places that depend on
their words only: after a sentence end, and within a sentence after the word with the smallest hash of every run of
eight. No wrapped line is longer than that, and a word's place among its seven neighbours on either side
decides. Any shared passage of 50 words therefore holds a whole window that is wrapped alike wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.llm import words

LINES = 3
# A repeated passage of fewer words and fewer bytes stays, as such passages are common. The bytes count for scripts without
# spaces between words and for lists of long words.
MIN_WORDS, MIN_BYTES = 8, 40
# Longest wrapped line in words. A passage of 6 * MAX_LINE words holds a whole window.
MAX_LINE = 8
_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))


def wrapped_lines(block: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines of the texts in a block: the byte start, number of words and hash of each line, and the number of the first
    line of each text."""
    starts, hashes = words.word_hashes(block, words.EXACT)
    if not len(starts):
        return starts, starts, hashes, np.zeros(len(offsets) + 1, np.int64)
    raw = np.frombuffer(block, np.uint8)
    feeds = np.cumsum(raw == 10)[starts]
    ends_here = _SENTENCE_END[raw[words.word_stops(block, words.EXACT)]]
    begins = np.append(True, ends_here[:-1] | (feeds[1:] > feeds[:-1]))  # texts are separated by line feeds
    if len(hashes) >= MAX_LINE:
        sentence = np.cumsum(begins)
        runs = np.flatnonzero(sentence[: 1 - MAX_LINE] == sentence[MAX_LINE - 1 :])
        smallest = runs + np.lib.stride_tricks.sliding_window_view(hashes, MAX_LINE)[runs].argmin(axis=1)
        begins[smallest[smallest + 1 < len(begins)] + 1] = True
    first = np.flatnonzero(begins)
    size = np.diff(np.append(first, len(starts)))
    place = np.arange(len(starts)) - np.repeat(first, size)
    line_hash = words.mix(np.add.reduceat(words.mix(hashes + place.astype(np.uint64)), first))
    return starts[first], size, line_hash, np.searchsorted(starts[first], np.append(offsets, len(block) + 1))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = batch.column("doc_id"), batch.column("row_key").to_numpy()
        for first, block, offsets in words.grouped_texts(batch.column("text").to_pylist()):
            _, _, line_hash, cuts = wrapped_lines(block, offsets)
            window = words.window_hashes(line_hash, LINES)
            if not len(window):
                continue
            text = np.repeat(np.arange(len(offsets)), np.diff(cuts))
            at = np.flatnonzero(text[: len(window)] == text[LINES - 1 :])
            text = text[at]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(window[at].view(np.int64)),
                    ids.take(pa.array(text + first)),
                    pa.array(keys[text + first]),
                    pa.array((at - cuts[text]).astype(np.int32)),
                ],
                names=["window", "doc_id", "row_key", "line"],
            )


def without_passages(text: str, windows: np.ndarray) -> tuple[str, int]:
    """``text`` without the passages that the given windows cover together, and the number of lines removed. The space
    behind a line goes with it; short passages stay."""
    block = text.encode("utf-8", "surrogatepass")
    starts, size, _, _ = wrapped_lines(block, np.array([0]))
    bounds = np.append(starts, len(block))
    bounds[0] = 0
    covered = np.unique(np.asarray(windows)[:, None] + np.arange(LINES))
    passages = np.split(covered, np.flatnonzero(np.diff(covered) > 1) + 1)
    removed = [p for p in passages if size[p].sum() >= MIN_WORDS or bounds[p[-1] + 1] - bounds[p[0]] >= MIN_BYTES]
    if not removed:
        return text, 0
    lines = np.concatenate(removed)
    left = b"".join(block[bounds[i] : bounds[i + 1]] for i in np.setdiff1d(np.arange(len(starts)), lines))
    return left.decode("utf-8", "surrogatepass"), len(lines)


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_removed", T.LongType())]))
def _rewrite(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
    out = [(None, 0) if at is None else without_passages(text, at) for text, at in zip(texts, windows, strict=True)]
    return pd.DataFrame(out, columns=["text", "n_removed"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with repeated passages cut from ``text``, and the
    column n_removed_lines, which replaces one of that name. Every row stays; a text can become empty.

    Missing and empty texts stay as they are. Texts of fewer than three lines have no
    window and stay whole. Repeated rows are one document: none is a later copy of the other.
    """
    columns = [c for c in docs.columns if c not in ("text", "n_removed_lines")]
    text = F.col("text").cast("string")
    others = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("others")
    keyed = docs.select(others, text.alias("text"), F.xxhash64("doc_id", text).alias("row_key"))
    windows = keyed.select(F.col("others.doc_id").cast("long").alias("doc_id"), "row_key", "text").mapInArrow(
        _windows, "window long, doc_id long, row_key long, line int"
    )
    in_order = Window.partitionBy("window").orderBy("doc_id", "row_key", "line")
    later = (
        windows.withColumn("occurrence", F.rank().over(in_order))
        .filter("occurrence > 1")
        .groupBy("row_key")
        .agg(F.collect_set("line").alias("windows"))
    )
    found = F.col("windows").isNotNull()
    done = keyed.join(later, "row_key", "left").withColumn("new", _rewrite(F.when(found, F.col("text")), F.col("windows")))
    new_text = F.when(found, F.col("new.text")).otherwise(F.col("text")).alias("text")
    in_place = [new_text if c == "text" else F.col(f"others.`{c}`") for c in docs.columns if c != "n_removed_lines"]
    return done.select(*in_place, F.col("new.n_removed").alias("n_removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the ``documents`` table without repeated passages."""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
