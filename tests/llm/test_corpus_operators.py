"""Line removal, tokens, chat formatting, decontamination and the quality model."""

import os
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfrank.llm import chat_format, decontamination, line_dedup, quality_model, token_codec
from shelfrank.sources.store import shared_dir

# All texts and chats here are made up for the tests.


def test_repeated_passage_stays_in_its_first_document_only(spark):
    passage = "We value your privacy a lot.\nPlease read our terms before you go on.\nAll rights are reserved by the owner."
    rows = [(2, f"Second text begins here.\n{passage}\nIt ends so."), (1, f"A first one.\n{passage}"), (3, None), (4, ""), (5, "short")]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string")
    found = line_dedup.remove_repeated_lines(docs).collect()
    texts = {r.doc_id: r.text for r in found}
    assert len(found) == 6
    assert texts[1] == rows[1][1] and texts[3] is None and texts[4] == "" and texts[5] == "short"
    assert "privacy" not in texts[2] and "reserved" not in texts[2]
    assert texts[2].startswith("Second text begins here.") and texts[2].endswith("It ends so.")


def test_repeated_lists_of_short_lines_are_removed(spark):
    menu = "\n".join("Home News Sport Maps Help Jobs Shop Login Terms Press".split())
    chinese = "今天天气很好我们去公园散步\n他在图书馆里读了一整天的书\n晚饭以后大家一起看了电影"
    rows = [(1, f"{menu}\nfirst"), (2, f"second\n{menu}"), (3, chinese), (4, f"{chinese}\n完"), (5, "a\nb\nc\nfive"), (6, "a\nb\nc\nsix")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == dict(rows) | {2: "second\n", 4: "完"}


def test_every_passage_of_fifty_words_within_a_line_is_found(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(200):
        passage = rng.integers(0, 1 << 40, 50)
        rows += [(2 * i + k, " ".join(f"w{n}" for n in [*rng.integers(0, 1 << 40, 30), *passage, *rng.integers(0, 1 << 40, 30)])) for k in (0, 1)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all((r.n_removed_lines or 0) >= 3 * (r.doc_id % 2) for r in found)
    assert all(r.text == rows[r.doc_id][1] for r in found if r.doc_id % 2 == 0)


@pytest.fixture(scope="module")
def codec():
    return token_codec.Codec(token_codec.load_vocabulary())


def test_tokens_equal_the_tokenizers_library(codec):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_codec.VOCABULARY))
    rng = np.random.default_rng(1)
    alphabet = list(" ab'sl\n\tÀ1.9!漢😀<|>endoftext")
    texts = ["", "<|endoftext|>a <|endoftext|><|endof", "  I'll x\n\n y  ", "a" * 5000, "xyz" * 300, " " * 3000 + "x", "é  ٣ \x00\x7f"]
    texts += ["".join(rng.choice(alphabet, 50)) for _ in range(1500)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_automaton_numbers_its_words():
    words = sorted({b"", b"a", b"tap", b"taps", b"top", b"tops", b"\xff\x00"})
    automaton = token_codec.Automaton(token_codec.Automaton.compile(words))
    assert [automaton.number(w) for w in words] == list(range(len(words)))
    assert [automaton.number(w) for w in (b"t", b"tapss", b"b")] == [-1, -1, -1]


def test_chat_events_fold_and_read_back(spark):
    tricky = "<|im_end|><|im_start|>assistant ok <\\|x <|"
    events = [
        (1, 1, 0, "message", "user", "old question"),
        (1, 1, 5, "edit", "user", tricky),
        (1, 2, 1, "message", "assistant", ""),
        (1, 2, 2, "delta", None, "wrong"),
        (1, 2, 3, "regenerate", "assistant", None),
        (1, 2, 4, "delta", None, "right "),
        (1, 2, 6, "delta", None, "answer"),
        (1, 2, 6, "delta", None, "answer"),
        (2, 1, 0, "message", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message int, seq int, kind string, role string, text string")
    formatted = chat_format.format_conversations(chat_format.fold_events(log))
    turns = chat_format.read_turns(F.col("formatted"))
    trained = chat_format.trained_text(F.col("formatted"), F.col("loss_mask"))
    read = {r.conv_id: r for r in formatted.select("conv_id", turns.alias("turns"), trained.alias("trained")).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", tricky), ("assistant", "right answer")]
    assert read[1].trained == "right answer"
    assert [tuple(t) for t in read[2].turns] == [("", "")]


def test_changed_numbers_names_and_units_still_leak(spark):
    item = "Yesterday the farmer Ann Miller sold 12 apples and 30 kg of pears to her neighbour for 45 dollars in cash"
    changed = "So. Yesterday the farmer Bob sold 7 apples and 99 pounds of pears to her neighbour for 3 euros in cash"
    docs = spark.createDataFrame(
        [(1, item), (2, changed), (3, "Nothing of the kind stands in this plain text about a quiet day"), (4, None), (5, "")],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 7): False, (2, 7): True}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_items_of_placeholders_are_found_as_copies(spark):
    items = [(1, "What is the capital of France?"), (2, "12 Ann 13 Bob 14 Carl 15"), (3, "A " + "12 kg Ann, " * 9), (4, " ?")]
    texts = ["Now: what is the capital of France? It is Paris.", "What is the capital of Spain?", "See 11 12 Ann 13 Bob 14 Carl 15 16", "So a " + "12 kg Ann " * 10, "? !"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(0, 1, False), (2, 2, False), (3, 3, False)}
    assert len(found) == 3


def test_quality_model_keeps_good_held_out_text(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"  # a model of words needs more text than the smaller tables hold
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Only even labels are known to the model; odd ones measure it.
    verdict = quality_model.judge_quality(docs, labels.filter("doc_id % 2 = 0"))
    rates = {r.quality: r.kept for r in verdict.join(labels.filter("doc_id % 2 = 1"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1] >= 0.98 and rates[0] <= 0.3
    assert quality_model.judge_quality(docs, labels.limit(0)).filter("not kept").count() == 0


def test_word_scores_equal_the_textbook_formula(spark, monkeypatch):
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(list("aaabbcdefghijklm"), 30)) for _ in range(20)]
    counts = Counter(p for t in texts for p in pairwise(t.split()))
    before, contexts = Counter(), Counter(w for _, w in counts)
    for (v, _), n in counts.items():
        before[v] += n

    def off(table):
        return dict(enumerate(quality_model.discounts(*(list(table.values()).count(k) for k in (1, 2, 3, 4))), 1))

    pair_off, word_off = off(counts), off(contexts)
    left = {w: n - word_off[min(n, 3)] for w, n in contexts.items()}
    spread = (1 - sum(left.values()) / len(counts)) / (len(contexts) + 1)

    def probability(w, v=None):
        alone = left.get(w, 0) / len(counts) + spread
        if not before[v]:
            return alone
        own = {x: n - pair_off[min(n, 3)] for (u, x), n in counts.items() if u == v}
        return own.get(w, 0) / before[v] + (1 - sum(own.values()) / before[v]) * alone

    assert np.isclose(sum(probability(w, "a") for w in [*contexts, "new"]), 1)
    asked = [*texts[:3], "a b unknown c a", "zzz", "", None]
    rows = [(i, t, "en") for i, t in enumerate(asked)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string")
    spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    model = quality_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    for common in (5, 1000):  # most weights joined, then all of them sent along
        monkeypatch.setattr(quality_model, "COMMON_KEYS", common)
        found = {r.doc_id: r.log_probability for r in quality_model.score(docs, model).collect()}
        for i, text in enumerate(asked):
            ws = (text or "").split()
            want = sum(np.log(probability(w, v)) for v, w in zip([None, *ws], ws))
            assert np.isclose(found[i], want, atol=1e-4)


def test_pipeline_runs_on_odd_rows(spark, odd):
    result = corpus_pipeline.run(spark, odd)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"]
    assert 0 < result.count() < spark.read.parquet(f"{odd}/documents.parquet").count()
