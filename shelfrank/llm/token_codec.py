"""Encode texts to BPE token ids and back with a compiled lexicon.

Frequent words are looked up in a minimal acyclic transducer: an automaton that shares the prefixes and
suffixes of its words and adds up numbers along a path to the word's place in a table of ids.
It is one flat array of bytes that every Python worker maps into memory. Words it does not hold are merged
exactly, by the rank of the merge rules. The vocabulary file is one of the ``tokenizers`` library with a byte-level BPE model.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import mmap
import os
import pickle
import re
import tempfile
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

VOCABULARY = "byte_bpe_50k.json"
# Words are cut off a text by the byte-level pattern of the vocabulary.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A worker remembers the ids of this many words of up to this length, then starts afresh.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 500_000, 64
LONG_WORD = 64
# Ids of this many texts are in memory together.
ROWS_AT_ONCE = 500


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Automaton:
    """Minimal acyclic automaton over byte strings that numbers its words in sorted order.

    One block of bytes: the sizes, then as 32-bit integers the first arc and the final flag of every state, and the target of
    every arc with the number of words that precede it within its state; last the byte of every arc.
    """

    def __init__(self, data):
        """``data`` is a compiled automaton with a ``find`` method, such as bytes or a memory map."""
        cells = memoryview(data)
        n_states, n_arcs, self.root = cells[:12].cast("i")
        sections = [12]
        for size in (n_states + 1, n_states, n_arcs, n_arcs):
            sections.append(sections[-1] + 4 * size)
        self.first, self.final, self.target, self.before = (
            cells[a:b].cast("i") for a, b in zip(sections, sections[1:], strict=False)
        )
        self.labels, self.base = data, sections[-1]

    @staticmethod
    def compile(sorted_words: Iterable[bytes]) -> bytes:
        """Add words in sorted order; a finished state equal to an earlier one is replaced by it."""
        first, final, target, before, labels = array("i", [0]), array("i"), array("i"), array("i"), bytearray()
        known: dict[tuple, tuple[int, int]] = {}
        path: list[list] = [[0, []]]  # per depth: final flag, arcs (byte, target, words below)
        last = b""

        def finished(state: list) -> tuple[int, int]:
            key = (state[0], tuple(state[1]))
            if key not in known:
                count = state[0]
                for byte, to, below in state[1]:
                    labels.append(byte)
                    target.append(to)
                    before.append(count)
                    count += below
                final.append(state[0])
                first.append(len(labels))
                known[key] = (len(final) - 1, count)
            return known[key]

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = path.pop()
                path[-1][1].append((last[len(path) - 1], *finished(state)))

        for word in sorted_words:
            shared = len(os.path.commonprefix([last, word]))
            close(shared)
            path.extend([0, []] for _ in word[shared:])
            path[-1][0] = 1
            last = word
        close(0)
        root, _ = finished(path[0])
        sizes = array("i", [len(final), len(labels), root])
        return b"".join(x.tobytes() for x in (sizes, first, final, target, before)) + bytes(labels)

    def number(self, word: bytes) -> int:
        """Place of ``word`` among the sorted words, or -1."""
        first, find, base, state, total = self.first, self.labels.find, self.base, self.root, 0
        for i in range(len(word)):
            arc = find(word[i : i + 1], base + first[state], base + first[state + 1]) - base
            if arc < 0:
                return -1
            total += self.before[arc]
            state = self.target[arc]
        return total if self.final[state] else -1


class Vocabulary:
    """Token bytes, merge ranks and special tokens of a vocabulary file."""

    def __init__(self, definition: dict):
        to_byte = byte_characters()
        model = definition["model"]
        as_bytes = lambda token: bytes(to_byte[c] for c in token)
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in self.special}
        pairs = [tuple(map(as_bytes, m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.ids[a + b] for a, b in pairs]
        self.bytes = [self.ids[bytes([b])] for b in range(256)]
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.names = {i: str(i) for i in self.tokens}

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word by repeatedly merging the leftmost pair of the lowest rank."""
        ids, none = [self.bytes[b] for b in word], len(self.merged)
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        rank = self.ranks.get
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:], strict=False)]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            ids[i : i + 2] = [self.merged[least]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges from a queue, for words where searching all pairs each time is slow."""
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        queue = [(self.ranks[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            rank, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0 and (new := (ids[left], ids[after[left]])) in self.ranks:
                    heapq.heappush(queue, (self.ranks[new], left, new))
        return [i for i in ids if i >= 0]


def compile_lexicon(vocabulary: Vocabulary, frequent_words: Iterable[str] = ()) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Automaton, id table and its offsets for the frequent words.

    The vocabulary's own tokens are the words that were frequent enough to be merged whole;
    ``frequent_words`` adds more, with a leading space where they follow one.
    """
    lexicon = sorted({*vocabulary.ids, *(w.encode("utf-8", "surrogatepass") for w in frequent_words)})
    ids = [vocabulary.merge(w) for w in lexicon]
    return Automaton.compile(lexicon), np.array([i for own in ids for i in own], np.int32), np.cumsum([0, *map(len, ids)])


class Remembered(dict):
    """Ids by word; a word seen for the first time is looked up."""

    def __init__(self, look_up):
        super().__init__()
        self.look_up = look_up

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.look_up(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Codec:
    """Encoder and decoder of a Python worker. It travels without its map and its memory of words."""

    def __init__(self, vocabulary: Vocabulary, frequent_words: Iterable[str] = ()):
        self.vocabulary = vocabulary
        self.lexicon, self.table, self.offsets = compile_lexicon(vocabulary, frequent_words)
        self.automaton, self.known = None, Remembered(self.word)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("automaton", "known")}

    def __setstate__(self, state):
        self.__dict__ |= state | {"automaton": None, "known": Remembered(self.word)}

    def _mapped(self) -> Automaton:
        with tempfile.TemporaryFile() as file:  # already unlinked; the map keeps it until the worker ends
            file.write(self.lexicon)
            file.flush()
            return Automaton(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    def word(self, word: str) -> tuple[int, ...]:
        """Ids of one word: from the lexicon, or else by merging."""
        self.automaton = self.automaton or self._mapped()
        raw = word.encode("utf-8", "surrogatepass")
        number = self.automaton.number(raw)
        if number >= 0:
            return tuple(self.table[self.offsets[number] : self.offsets[number + 1]].tolist())
        return tuple(self.vocabulary.merge(raw))

    def encode(self, text: str) -> list[int]:
        """Token ids; strings of special tokens become those tokens."""
        special = self.vocabulary.special
        parts = re.split("(" + "|".join(map(re.escape, special)) + ")", text) if any(s in text for s in special) else [text]
        out: list[int] = []
        for part in parts:
            if part in special:
                out.append(special[part])
            else:
                out.extend(chain.from_iterable(map(self.known.__getitem__, WORD.findall(part))))
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """Text of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids)).decode("utf-8", "replace")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a vocabulary file on the driver; the default is VOCABULARY in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return Vocabulary(json.load(file))


def _with_codec(docs: DataFrame, vocabulary: Vocabulary | None, per_batch, schema: str) -> DataFrame:
    """Apply ``per_batch(codec, batch)`` to the Arrow batches of ``docs``."""
    # Bounded by the vocabulary. The codec travels as bytes that hold its code too, so workers need no installed package. A worker
    # keeps the unpacked codec, and the words it remembers, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast({"packed": cloudpickle.dumps(Codec(vocabulary or load_vocabulary()))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        codec = kept["codec"] = kept.get("codec") or pickle.loads(kept["packed"])
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield per_batch(codec, batch.slice(start, ROWS_AT_ONCE))

    return docs.mapInArrow(run, schema)


def _digests(codec: Codec, batch: pa.RecordBatch) -> pa.RecordBatch:
    numbers, ids_digests, text_digests = [], [], []
    for text in batch.column("text"):
        ids = codec.encode(text.as_py() or "")
        numbers.append(len(ids))
        ids_digests.append(hashlib.sha256(",".join(map(codec.vocabulary.names.__getitem__, ids)).encode()).hexdigest())
        text_digests.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(numbers, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
        names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    )


def token_digests(docs: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text; other columns are ignored): the number of tokens, the SHA-256 of the
    comma-joined ids, and that of the text decoded from them.

    A missing or empty text has no tokens. Repeated rows return repeated rows.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return _with_codec(texts, vocabulary, _digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """``docs`` with the column token_ids, an array of the ids of ``text`` (empty for a missing text).
    All other columns stay; one named token_ids is replaced."""
    docs = docs.drop("token_ids")

    def add_ids(codec: Codec, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, ends = array("i"), [0]
        for text in batch.column("text"):
            ids.extend(codec.encode(text.as_py() or ""))
            ends.append(len(ids))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()))
        return pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "token_ids"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return _with_codec(docs, vocabulary, add_ids, f"{schema}, token_ids array<int>")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token and round-trip digests of every document of the ``documents`` table."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
