"""Byte-pair encoding by backtracking, and decoding through an offset table.

Merging pairs one by one costs time quadratic in the piece. Here an Aho-Corasick automaton gives
the longest vocabulary token at every position, and a token is accepted after another only if
the two are *compatible*: merging their joint text would leave the border between them alone. A
dead end falls back to the next shorter token, and positions proven dead are never tried again,
so a piece takes linear time and gets exactly the tokens that merging would give.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

# The split pattern of byte-level BPE vocabularies: contractions, words, numbers, signs, spaces.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Long texts are split in stretches of about this many characters, cut where a piece must begin.
STRETCH = 1 << 16
# Characters of classes that no newer version of Unicode has changed: Latin letters, dashes, quotes.
SETTLED = regex.compile("[\\u0000-\\u024f\\u2010-\\u2027]*+")
PIECE_BEGINS = regex.compile("(?<=[A-Za-z]) (?=[A-Za-z])")
LONGEST_CACHED_PIECE = 64
CACHED_PIECES = 250_000
BATCH_CHARACTERS = 1 << 22
NO_LIMIT = 1 << 62


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder for one byte-level BPE vocabulary (the text of its JSON file)."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        symbols = byte_symbols()
        vocabulary = model["model"]["vocab"]
        text_of = {i: bytes(symbols[c] for c in token) for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        special_bytes = {i: token.encode() for token, i in self.special.items()}
        self.tokens = [text_of.get(i, special_bytes.get(i, b"")) for i in range(1 + max([*text_of, *special_bytes]))]

        self.merged: dict[tuple[int, int], int] = {}
        self.parts = {i: (i, i) for i, token in text_of.items() if len(token) == 1}
        for pair in model["model"]["merges"]:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            whole = vocabulary[left + right]
            self.merged[vocabulary[left], vocabulary[right]] = whole
            self.parts.setdefault(whole, (vocabulary[left], vocabulary[right]))
        # A token's id serves as its merge rank below.
        ranks = list(self.merged.values())
        if ranks != sorted(ranks):
            raise ValueError("the vocabulary's ids must follow its merge order")

        ids = {token: i for i, token in text_of.items() if i in self.parts}
        self.shorter = {i: next((ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ids), -1) for token, i in ids.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, i))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.split = regex.compile(SPLIT)
        self.split_any = pre_tokenizers.Split(Regex(SPLIT), "isolated")
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # Recently seen pieces and, before them, an older generation: frequent ones stay.
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.lengths = np.array([len(t) for t in self.tokens], dtype=np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.table = np.frombuffer(b"".join(self.tokens), dtype=np.uint8)

    def border_holds(self, left: int, right: int) -> bool:
        """Whether merging the text of two tokens never joins bytes across their border.

        Undoes the merges next to the border, latest first. A pair that could have merged across
        it before the merge just undone would have done so.
        """
        limit = NO_LIMIT
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < limit:
                return False
            inner, outer = self.parts[left][1], self.parts[right][0]
            undo_left = left > right if inner != left and outer != right else inner != left
            if undo_left:
                limit, left = left, inner
            elif outer != right:
                limit, right = right + 1, outer
            else:
                return True

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8", "replace")
        longest = [-1] * len(data)
        for end, (reach, token) in self.automaton.iter(data.decode("latin-1")):
            longest[end - reach] = token
        lengths, shorter, compatible = self.tokens, self.shorter, self.compatible
        out: list[int] = []
        dead = bytearray(len(data) + 1)
        at, token = 0, longest[0]
        while at < len(data):
            end = at + len(lengths[token])
            fits = not dead[end]
            if fits and out:
                pair = out[-1], token
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self.border_holds(*pair)
            if fits:
                out.append(token)
                at = end
                token = longest[at] if at < len(data) else -1
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                dead[at] = 1
                token = out.pop()
                at -= len(lengths[token])
        return tuple(out)

    def ids_of_piece(self, piece: str) -> tuple[int, ...]:
        found = self.pieces.get(piece)
        if found is None:
            found = self.older.get(piece) or self.encode_piece(piece)
            if len(piece) <= LONGEST_CACHED_PIECE:
                if len(self.pieces) >= CACHED_PIECES:
                    self.older, self.pieces = self.pieces, {}
                    self.compatible.clear()
                self.pieces[piece] = found
        return found

    def split_text(self, text: str) -> Iterator[str]:
        """The pieces within which tokens merge.

        Unicode versions differ in which characters are letters, so the tokenizers library, whose
        tokens these must be, splits whatever holds characters that came late.
        """
        at = 0
        while at < len(text):
            cut = PIECE_BEGINS.search(text, at + STRETCH)
            end = cut.start() if cut else len(text)
            part = text[at:end]
            yield from self.split.findall(part) if SETTLED.fullmatch(part) else (piece for piece, _ in self.split_any.pre_tokenize_str(part))
            at = end

    def encode(self, text: str) -> list[int]:
        parts = self.special_split.split(text) if self.special and any(s in text for s in self.special) else [text]
        out: list[int] = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
            else:
                out.extend(chain.from_iterable(map(self.ids_of_piece, self.split_text(part))))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Copy every token's bytes from the table at once; broken UTF-8 becomes U+FFFD."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        source = np.repeat(self.offsets[ids] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.table[source].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(digest: str, shared) -> BytePairCodec:
    return BytePairCodec(shared.value)


class _Shared:
    """A broadcast vocabulary; equal vocabularies share one codec in each Python worker."""

    def __init__(self, spark, spec: str):
        self.digest = hashlib.sha256(spec.encode()).hexdigest()
        self.spec = spark.sparkContext.broadcast(spec)

    def __hash__(self):
        return hash(self.digest)

    def __eq__(self, other):
        return self.digest == other.digest

    @property
    def value(self) -> str:
        return self.spec.value

    def codec(self) -> BytePairCodec:
        return _codec(self.digest, self)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, token_ids array<int>`` for every row of ``docs(doc_id, text)``.

    ``vocabulary`` is the text of a byte-level BPE file. Special tokens written in a text get
    their own ids. A null or empty text gives an empty list; repeated rows are each encoded.
    """
    shared = _Shared(docs.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.codec()
        for batch in batches:
            ids, ends = [], [0]
            total = 0
            for text in batch.column(1):
                own = np.array(codec.encode(text.as_py() or ""), dtype=np.int32)
                ids.append(own)
                total += len(own)
                ends.append(total)
            values = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["doc_id", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` for rows of ``encode_documents``; null lists decode to ''."""
    shared = _Shared(encoded.sparkSession, vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.codec()
        for batch in batches:
            texts = [codec.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else "" for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["doc_id", "token_ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {kind}, token_ids array<int>, decoded string")


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` for every row of ``docs(doc_id, text)``, in one pass.

    The same as decoding what ``encode_documents`` gives, but each task needs one Python worker and
    one codec instead of two. Finished rows leave a task every ``BATCH_CHARACTERS``.
    """
    shared = _Shared(docs.sparkSession, vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def finished(keys: pa.Array, ids: list[np.ndarray], texts: list[str]) -> pa.RecordBatch:
        ends = np.cumsum([0, *map(len, ids)])
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
        return pa.RecordBatch.from_arrays([keys, tokens, pa.array(texts, pa.string())], ["doc_id", "token_ids", "decoded"])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.codec()
        for batch in batches:
            start, size, ids, texts = 0, 0, [], []
            for row, text in enumerate(batch.column(1), 1):
                ids.append(np.array(codec.encode(text.as_py() or ""), dtype=np.int32))
                texts.append(codec.decode(ids[-1]))
                size += len(texts[-1])
                if size >= BATCH_CHARACTERS or row == batch.num_rows:
                    yield finished(batch.column(0).slice(start, row - start), ids, texts)
                    start, size, ids, texts = row, 0, [], []

    return docs.select("doc_id", "text").mapInArrow(code, f"doc_id {kind}, token_ids array<int>, decoded string")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts with checksums of the ids and of the decoded text, one row per document."""
    return round_trip(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def encode_with_proof(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, token_ids, n_tokens, exact`` for every row; ``exact`` tells whether decoding the
    tokens gives the text again, as it does for all valid UTF-8."""
    shared = _Shared(docs.sparkSession, vocabulary)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.codec()
        for batch in batches:
            ids, exact = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                ids.append(np.array(codec.encode(text), dtype=np.int32))
                exact.append(codec.decode(ids[-1]) == text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int64()), pa.array(exact, pa.bool_())], ["doc_id", "token_ids", "n_tokens", "exact"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(code, f"doc_id {kind}, token_ids array<int>, n_tokens long, exact boolean")
