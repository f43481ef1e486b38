"""Exact byte-pair encoding by backtracking over longest token matches, and decoding.

A text is first cut into words as the vocabulary's own splitter does.  Within
a word, an Aho-Corasick automaton finds the longest token at every position.
The encoder walks from left to right, takes the longest token that may stand
after the one before it, and steps back when none fits.  Which two tokens may
be neighbours follows from the merge order alone and is kept in a table, so a
word takes linear time.  Decoding gathers token bytes through an offset table.
"""

from __future__ import annotations

import json
import os
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.rows import add_columns, broadcast_file, table, texts

TOKENIZER_FILE = "byte_bpe_50k.json"

# How the vocabulary splits text into words before merging bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Beyond this letter, Unicode tables of the two regular-expression libraries differ.
AGREED_BELOW = "԰"
# A space inside longer white space can't be used to cut a text beforehand.
TIED_SPACE = regex.compile(r"\s \s|\s $")
KEPT_WORDS = 200_000
KEPT_LENGTH = 64


def byte_alphabet() -> dict[str, str]:
    """Printable stand-in of each byte in vocabulary files -> that byte as a Latin-1 character."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): chr(b) for b in shown} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


class _Memo(dict):
    """Encoded words by text; long ones are computed anew each time."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, word):
        made = self._compute(word)
        if len(word) <= KEPT_LENGTH:
            self[word] = made
        return made


class WordwiseEncoder:
    """Encodes a text piece by piece, from one space to the next, and remembers the pieces."""

    def __init__(self):
        self._pieces = _Memo(lambda piece: self.encode_piece(" " + piece))

    def encode_piece(self, piece: str) -> bytes:
        """32-bit token ids of a text that isn't empty."""
        raise NotImplementedError

    def encode_plain(self, text: str) -> bytes:
        """32-bit token ids of any text, without regard to added tokens."""
        if len(self._pieces) > KEPT_WORDS:
            self._pieces.clear()
        if not text:
            return b""
        if TIED_SPACE.search(text):
            return self.encode_piece(text)
        first, *others = text.split(" ")
        return (self.encode_piece(first) if first else b"") + b"".join(map(self._pieces.__getitem__, others))


class BytePairEncoder(WordwiseEncoder):
    """Encodes text with one byte-level BPE vocabulary file (``tokenizers`` JSON)."""

    def __init__(self, definition: bytes):
        super().__init__()
        self._library = Tokenizer.from_str(definition.decode("utf-8"))
        spec = json.loads(definition)
        alphabet = str.maketrans(byte_alphabet())
        vocabulary = spec["model"]["vocab"]
        ids = {name.translate(alphabet): i for name, i in vocabulary.items()}
        self._alphabet = alphabet
        # Tokens are numbered in merge order: 0-255 single bytes, then one per merge.
        spelled = [chr(b) for b in range(256)]
        number = {s: n for n, s in enumerate(spelled)}
        self._left, self._right, self._merged = [0] * 256, [0] * 256, {}
        for merge in spec["model"]["merges"]:
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            a, b = a.translate(alphabet), b.translate(alphabet)
            if a + b not in number:
                number[a + b] = len(spelled)
                spelled.append(a + b)
                self._left.append(number[a])
                self._right.append(number[b])
            self._merged.setdefault((number[a], number[b]), number[a + b])
        reached = [True] * 256
        for n in range(256, len(spelled)):
            a, b = self._left[n], self._right[n]
            reached.append(reached[a] and reached[b] and self._seam_holds(a, b))
        self._automaton = ahocorasick.Automaton()
        for n, s in enumerate(spelled):
            if reached[n]:
                self._automaton.add_word(s, (n, len(s)))
        self._automaton.make_automaton()
        self._length = [len(s) for s in spelled]
        self._shorter = [
            next((number[s[:k]] for k in range(len(s) - 1, 0, -1) if s[:k] in number and reached[number[s[:k]]]), -1)
            for s in spelled
        ]
        self._ids = [ids[s] for s in spelled]
        self._neighbours: dict[int, bool] = {}
        self._words = _Memo(self._encode_word)

        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._added = added
        self._added_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")

    def _seam_holds(self, a: int, b: int) -> bool:
        """Whether no merge across the border of ``a`` and ``b`` comes before those that built them."""
        while a > 255 or b > 255:
            if a > b:
                limit, a = a, self._right[a]
            else:
                limit, b = b + 1, self._left[b]
            if self._merged.get((a, b), limit) < limit:
                return False
        return True

    def _may_follow(self, a: int, b: int) -> bool:
        pair = a << 32 | b
        known = self._neighbours.get(pair)
        if known is None:
            known = self._neighbours[pair] = (a, b) not in self._merged and self._seam_holds(a, b)
        return known

    def _encode_word(self, word: str) -> bytes:
        text = word.encode("utf-8").decode("latin-1")
        longest = [-1] * len(text)
        for end, (token, size) in self._automaton.iter(text):
            longest[end - size + 1] = token
        taken, dead, at, token = [], set(), 0, longest[0]
        while at < len(text):
            while token >= 0:
                after = at + self._length[token]
                if after not in dead and (not taken or self._may_follow(taken[-1], token)):
                    break
                token = self._shorter[token]
            if token >= 0:
                taken.append(token)
                at = after
                token = longest[at] if at < len(text) else -1
            else:
                dead.add(at)
                token = taken.pop()
                at -= self._length[token]
        return array("i", [self._ids[t] for t in taken]).tobytes()

    def encode_piece(self, piece: str) -> bytes:
        if max(piece) < AGREED_BELOW:
            words = WORDS.findall(piece)
        else:
            words = [piece[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(piece)]
        return b"".join([self._words[w] for w in words])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text; added tokens are recognised where their text occurs."""
        for memo in (self._words, self._neighbours):
            if len(memo) > KEPT_WORDS:
                memo.clear()
        if self._added and any(a in text for a in self._added):
            parts = [
                np.int32(self._added[p]).tobytes() if p in self._added else self.encode_plain(p)
                for p in self._added_pattern.split(text)
            ]
            return np.frombuffer(b"".join(parts), dtype=np.int32)
        return np.frombuffer(self.encode_plain(text), dtype=np.int32)


class TokenTable:
    """Decodes token ids: all tokens' bytes in one row, and where each begins."""

    def __init__(self, definition: bytes):
        spec, alphabet = json.loads(definition), str.maketrans(byte_alphabet())
        entries = {i: name.translate(alphabet).encode("latin-1") for name, i in spec["model"]["vocab"].items()}
        entries |= {t["id"]: t["content"].encode("utf-8") for t in spec.get("added_tokens", [])}
        parts = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self._bytes = np.frombuffer(b"".join(parts), dtype=np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the token ids; bytes that aren't UTF-8 become replacement characters."""
        if not len(ids):
            return ""
        start = self._offsets[ids]
        size = self._offsets[np.asarray(ids, dtype=np.int64) + 1] - start
        end = np.cumsum(size)
        where = np.arange(end[-1]) + np.repeat(start - end + size, size)
        return self._bytes[where].tobytes().decode("utf-8", errors="replace")


_BUILT: dict[type, tuple[bytes, object]] = {}


def built(kind: type, definition: Broadcast):
    """The Python worker's own ``kind`` (an encoder or token table) for a broadcast file, built once."""
    data = definition.value
    known = _BUILT.get(kind)
    if known is None or known[0] != data:
        known = _BUILT[kind] = (data, kind(data))
    return known[1]


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file for all tasks; by default the one in the folder ``TOKENIZER_DIR`` names."""
    return broadcast_file(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def encode_documents(docs: DataFrame, definition: Broadcast, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, the tokens of each whole ``text``.

    NULL and empty texts have no tokens.  Rows aren't moved or merged, so
    repeated rows stay; an input column called ``token_ids`` is replaced.
    """

    def make(batch):
        encoder = built(BytePairEncoder, definition)
        found = [encoder.encode(t) for t in texts(batch)]
        offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
        values = np.concatenate(found) if found else np.empty(0, np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=pa.int32()))]

    return add_columns(docs, make, "token_ids array<int>", keep)


def decode_documents(encoded: DataFrame, definition: Broadcast, keep: list[str] | None = None) -> DataFrame:
    """``encoded`` with ``text``, decoded from ``token_ids`` (NULL or empty ids: an empty text)."""

    def make(batch):
        tokens = built(TokenTable, definition)
        column = batch.column("token_ids")
        values, ends = column.values.to_numpy(), column.offsets.to_numpy()
        return [[tokens.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]]

    return add_columns(encoded, make, "text string", keep)


def token_digests(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    definition = vocabulary(spark, tokenizer)
    encoded = encode_documents(docs.select("doc_id", "text"), definition, keep=["doc_id"])
    return decode_documents(encoded, definition).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again and return digests of both."""
    return token_digests(spark, table(spark, data_dir, "documents"))
