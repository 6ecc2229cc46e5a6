"""Find license notices in texts: fixed phrases, and an exact set-similarity join with notice templates.

A text block is a window of words. A template is reported when a block contains at least
MIN_CONTAINMENT of its distinct words, and among them its telling phrase: the one that sets its license apart from others
with nearly the same notice. The join finds every such block: words are ordered by their
frequency in all texts, rarest first, and a qualifying block must hold one of a template's
first words in that order (prefix filter), be large enough (length filter) and have enough
words left behind the first shared one (positional filter). What remains is counted exactly.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.store import ensure_checkpoint_dir

# Phrases whose words stand consecutively, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Notices and license texts in common use: the label that their presence gives, their telling phrase, and their words.
TEMPLATES = (
    ("apache-2.0", "apache license version 2 0", "Licensed under the Apache License, Version 2.0"),
    ("gpl-2.0", "gnu general public license version 2", "GNU General Public License, version 2"),
    ("gpl-3.0", "gnu general public license version 3", "GNU General Public License, version 3"),
    ("gpl-3.0", "gnu general public license v3", "GNU General Public License v3"),
    ("lgpl", "gnu lesser general public license", "GNU Lesser General Public License"),
    ("agpl", "gnu affero general public license", "GNU Affero General Public License"),
    ("mpl-2.0", "mozilla public license", "Mozilla Public License, Version 2.0"),
    ("cc-by-4.0", "cc by 4 0", "CC BY 4.0"),
    ("cc-by-sa-4.0", "cc by sa 4 0", "CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "cc by nc 4 0", "CC BY-NC 4.0"),
    (
        "gpl-2.0",
        "either version 2 of the license",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    (
        "gpl-3.0",
        "either version 3 of the license",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "mit-notice",
        "permission is hereby granted free of charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "isc",
        "permission to use copy modify",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "bsd",
        "redistribution and use in source",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
)
MIN_CONTAINMENT = 0.8

_WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"
_GAP = rf"[^{_WORD}]+"


def _phrase_pattern(phrases) -> str:
    joined = "|".join(p.replace(" ", _GAP) for p in phrases)
    return rf"(?i)(?<![{_WORD}])(?:{joined})(?![{_WORD}])"


def template_words(text: str) -> list[str]:
    return sorted(set(re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())))


def _least(size: int) -> int:
    return int(-(-MIN_CONTAINMENT * size // 1))


def _prepared(docs: DataFrame, templates: list[tuple[str, str, list[str]]]) -> DataFrame:
    """One row per text: word count, phrase places, the template words it holds, and its words if it
    holds enough of some template (a block cannot hold more than its text)."""
    vocabulary = F.array(*(F.lit(w) for w in sorted({w for _, _, ws in templates for w in ws})))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    anywhere = _phrase_pattern(PHRASES)
    split = docs.select(
        "doc_id",
        F.xxhash64("doc_id", text).alias("row_key"),
        F.split(F.lower(text), _GAP, -1).alias("parts"),
        F.when(text.rlike(anywhere), F.split(text, anywhere, -1)).alias("gaps"),
        F.when(text.rlike(anywhere), F.regexp_extract_all(text, F.lit(anywhere), F.lit(0))).alias("places"),
    )
    ends = [F.when(F.element_at("parts", i) == "", 1).otherwise(0) for i in (1, -1)]
    n_words = F.when(F.size("parts") > 1, F.size("parts") - ends[0] - ends[1]).otherwise(1 - ends[0])
    held = split.withColumn("held", F.array_intersect("parts", vocabulary)).withColumn("n_words", n_words.cast("long"))
    enough = reduce(
        Column.__or__,
        (F.size(F.array_intersect("held", F.array(*(F.lit(w) for w in ws)))) >= _least(len(ws)) for _, _, ws in templates),
        F.lit(False),
    )
    return held.select(
        "doc_id", "row_key", "n_words", "gaps", "places", "held", F.when(enough, F.array_remove("parts", "")).alias("parts")
    )


def _containing_blocks(prepared: DataFrame, templates: list[tuple[str, str, list[str]]], step: int) -> DataFrame:
    """(row_key, labels, score) of the texts with a block that contains a template. Blocks are 2 * ``step``
    words long and start every ``step`` words."""
    spark = prepared.sparkSession
    # Bounded by the vocabulary of the templates.
    seen = {r.word: r["count"] for r in prepared.select(F.explode("held").alias("word")).groupBy("word").count().collect()}
    rank = {w: i for i, w in enumerate(sorted({w for _, _, ws in templates for w in ws}, key=lambda w: (seen.get(w, 0), w)))}
    rows = []
    for number, (label, telling, ws) in enumerate(templates):
        ordered = sorted(rank[w] for w in ws)
        for position, first in enumerate(ordered[: len(ws) - _least(len(ws)) + 1]):
            rows.append((number, label, telling, ordered, _least(len(ws)), first, position))
    prefixes = spark.createDataFrame(
        rows, "template int, label string, telling string, template_ranks array<int>, least int, word int, position int"
    )
    ranks = F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))

    blocks = (
        prepared.filter("parts is not null")
        .select("row_key", "parts", F.explode(F.sequence(F.lit(1), F.size("parts"), F.lit(step))).alias("at"))
        .select("row_key", F.slice("parts", F.col("at"), F.lit(2 * step)).alias("block"))
        .select("row_key", "block", F.array_sort(F.filter(F.transform(F.array_distinct("block"), lambda w: ranks[w]), lambda r: r.isNotNull())).alias("ranks"))
    )
    in_a_row = F.concat(F.lit(" "), F.array_join("block", " "), F.lit(" ")).contains(F.concat(F.lit(" "), "telling", F.lit(" ")))
    overlap = F.size(F.array_intersect("ranks", "template_ranks"))
    matched = (
        blocks.select("*", F.posexplode("ranks").alias("before", "word"))
        .join(F.broadcast(prefixes), "word")
        .filter("size(ranks) >= least")
        .filter("least(size(template_ranks) - position, size(ranks) - before) + least(position, before) >= least")
        .filter(overlap >= F.col("least"))
        .filter(in_a_row)
    )
    return matched.groupBy("row_key").agg(
        F.collect_set("label").alias("template_labels"), F.max(overlap / F.size("template_ranks")).alias("score")
    )


def scan_licenses(docs: DataFrame, templates=TEMPLATES) -> DataFrame:
    """License labels of every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_words, the number of phrase places with the first and last word position,
    ``base_labels`` (of phrases), ``labels`` (of phrases and templates) and ``score``: the largest contained share of a phrase or reported
    template, 0 without any. A missing or empty text has no words and no labels. Repeated
    rows return repeated rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    worded = [(label, telling, template_words(text)) for label, telling, text in templates]
    prepared = _prepared(docs, worded).checkpoint()
    longest = max(len(re.findall(r"\w+", text)) for _, _, text in templates)
    found = _containing_blocks(prepared, worded, longest)

    words_in = lambda c: F.regexp_count(c, F.lit(f"[{_WORD}]+")).cast("long")
    first_word = F.map_from_arrays(
        F.array(*(F.lit(p.split()[0]) for p in PHRASES)), F.array(*(F.lit(label) for label in PHRASES.values()))
    )
    base = F.transform(
        F.coalesce("places", F.array().cast("array<string>")),
        lambda m: first_word[F.lower(F.regexp_extract(m, f"^[{_WORD}]+", 0))],
    )
    last = F.col("n_words") - words_in(F.element_at("gaps", -1)) - words_in(F.element_at("places", -1))
    return (
        prepared.drop("parts", "held")
        .withColumn("base", F.array_sort(F.array_distinct(base)))
        .join(found, "row_key", "left")
        .select(
            "doc_id",
            "n_words",
            F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_base"),
            words_in(F.element_at("gaps", 1)).alias("first_word"),
            last.alias("last_word"),
            F.array_join("base", ",").alias("base_labels"),
            F.array_join(
                F.array_sort(F.array_union("base", F.coalesce("template_labels", F.array().cast("array<string>")))), ","
            ).alias("labels"),
            F.when(F.col("places").isNotNull(), 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
        )
    )


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document of the ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
