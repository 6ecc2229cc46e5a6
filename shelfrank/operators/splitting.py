"""Repeatable sampling and train / validation / test splitting of cleaned rows.

Folds and samples come from md5 hash buckets of (reader, book), so a row's fold depends
only on its own keys, identical rows share a fold, and results do not change with the
partition layout. Sampling and splitting use different salts; with one hash a 25% sample
would fall wholly into training.

The holdout then returns half of each reader's validation and test rows to training:
rows of a (fold, reader) are numbered by book, is_read, rating, is_reviewed (NULLs
first); odd numbers stay held out, even numbers go to training. A reader with n rows in a
fold keeps ceil(n/2) of them held out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.hashing import md5_bucket
from shelfrank.operators.skew import number_within_groups

SPLIT_SALT, SPLIT_SEED = "split", 20
SAMPLE_SALT, SAMPLE_SEED = "sample", 0
# Fold weights 60 / 20 / 20 as upper bucket bounds out of 10000.
TRAIN_BELOW, VAL_BELOW = 6000, 8000
SIZES = (1, 5, 25, 100)
HELD_OUT_FOLDS = ("val", "test")
ORDER_COLUMNS = ["book_id", "is_read", "rating", "is_reviewed"]


def assign_folds(cleaned: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``fold``: 'train', 'val' or 'test' by the split bucket of (user_id, book_id)."""
    b = md5_bucket(SPLIT_SALT, seed, "user_id", "book_id")
    fold = F.when(b < TRAIN_BELOW, "train").when(b < VAL_BELOW, "val").otherwise("test")
    return cleaned.withColumn("fold", fold)


def downsample(cleaned: DataFrame, fraction: float, seed: int = SAMPLE_SEED) -> DataFrame:
    """Rows whose sample bucket is below ``fraction * 10000``; samples nest as the fraction grows."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be in (0, 1], got {fraction}")
    if fraction == 1:
        return cleaned
    return cleaned.where(md5_bucket(SAMPLE_SALT, seed, "user_id", "book_id") < F.lit(round(fraction * 10000)))


def number_held_out_rows(folded: DataFrame, **skew) -> DataFrame:
    """Rows of the validation and test folds with ``row_number`` 1..n within (fold, user_id)."""
    held = folded.where(F.col("fold").isin(*HELD_OUT_FOLDS))
    return number_within_groups(held, ["fold", "user_id"], ORDER_COLUMNS, "row_number", **skew)


def split_by_parity(numbered: DataFrame) -> DataFrame:
    """Replace ``row_number`` by ``part``: 'train' for even positions, 'held' for odd ones."""
    part = F.when(F.col("row_number") % 2 == 0, "train").otherwise("held")
    return numbered.withColumn("part", part).drop("row_number")


def holdout_split(folded: DataFrame, **skew) -> DataFrame:
    """Add ``split``: the fold for odd-numbered validation and test rows, else 'train'.

    Training-fold rows bypass the numbering window, so only held-out folds are shuffled.
    """
    train = folded.where(F.col("fold") == "train").withColumn("split", F.lit("train"))
    held = split_by_parity(number_held_out_rows(folded, **skew))
    held = held.withColumn("split", F.when(F.col("part") == "held", F.col("fold")).otherwise("train")).drop("part")
    return train.unionByName(held)


def merge_training(*parts: DataFrame) -> DataFrame:
    """UNION ALL by column name of training parts; duplicates are kept."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_rows(cleaned: DataFrame, seed: int = SPLIT_SEED, **skew) -> DataFrame:
    """Cleaned rows with their final ``split`` ('train', 'val' or 'test')."""
    return holdout_split(assign_folds(cleaned, seed), **skew).drop("fold")


def check_size(pct) -> int:
    """Data sizes are the integers 1, 5, 25 and 100; anything else (also the text '25') fails."""
    if isinstance(pct, bool) or not isinstance(pct, int) or pct not in SIZES:
        raise ValueError(f"unknown data size {pct!r}; expected one of {SIZES}")
    return pct


def sample_and_split(cleaned: DataFrame, pct: int, **skew) -> DataFrame:
    """One data size: sample the cleaned rows, then split the sample like the full data."""
    pct = check_size(pct)
    return split_rows(downsample(cleaned, pct / 100), **skew)
