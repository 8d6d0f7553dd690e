"""Byte-pair encoding and decoding with a fixed public vocabulary.

Encoding walks each word once. An Aho-Corasick automaton gives the longest
token that starts at every byte. The encoder takes that token if it can stand
beside the one before it, tries its shorter prefixes otherwise, and steps back
when none fits. Two tokens can stand side by side when merging would never have
joined bytes across their border; the answers are kept in a table. This gives
the merge procedure's own result in linear time, however long the word.

Decoding copies byte ranges out of one block of all tokens' bytes, found by an
offset table.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from siteprofile.llm.common import ragged_take, read

#: Contractions, then runs of letters, of digits and of other signs with at most one space before, then white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Words up to this many characters are remembered, at most so many of them at once.
SHORT, REMEMBERED = 48, 400_000


def _printable_bytes() -> dict[str, int]:
    """The printable stand-in of each byte in the vocabulary file: itself if visible, else the next sign from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def packed(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


def joined_block(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all pieces end to end, and where each begins."""
    return np.frombuffer(b"".join(pieces), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)


class Words(dict):
    """Token ids of words as packed 32-bit integers, worked out when a word is first seen."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        found = packed(self.encode(word.encode()))
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found


class Codec:
    """Encoder and decoder for the text of a byte-level BPE tokenizer file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        as_byte = _printable_bytes()
        merges = [m if isinstance(m, list) else m.split(" ") for m in merges]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Ranks order tokens by when merging makes them: single bytes first, then the merges as listed.
        singles = [t for t in vocab if len(t) == 1 and t not in added]
        order = [*singles, *(a + b for a, b in merges)]
        rank = {t: i for i, t in enumerate(order)}
        self.ids = [vocab[t] for t in order]
        self.parts = [(i, i) for i in range(len(singles))] + [(rank[a], rank[b]) for a, b in merges]
        self.joined = {pair: i for i, pair in enumerate(self.parts) if i >= len(singles)}
        raw = [bytes(as_byte[c] for c in t) for t in order]
        self.length = [len(t) for t in raw]
        by_bytes = {t: i for i, t in enumerate(raw)}
        self.shorter = [next((by_bytes[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in by_bytes), -1) for t in raw]
        self.longest = ahocorasick.Automaton()
        for t, i in by_bytes.items():
            self.longest.add_word(t.decode("latin-1"), i)
        self.longest.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.words = Words(self.encode_word)
        self.added = added
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        table = {vocab[t]: r for t, r in zip(order, raw)} | {i: t.encode() for t, i in added.items()}
        self.block, self.bounds = joined_block([table.get(i, b"") for i in range(max(table) + 1)])
        self.decimals, self.decimal_bounds = joined_block([b"%d," % i for i in range(max(table) + 1)])

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` as neighbours.

        Undo the later of the two merges again and again, looking only at the
        parts that touch the border; a join across it that merging would have
        made earlier rules the pair out.
        """
        known = self.fits.get((left, right))
        if known is not None:
            return known
        a, b, before, fits = left, right, len(self.parts), True
        while True:
            if self.joined.get((a, b), before) < before:
                fits = False
                break
            a_part, b_part = self.parts[a][1], self.parts[b][0]
            if a_part == a and b_part == b:
                break
            # Of two tokens made by the same merge, the left one is made first.
            if b_part == b or (a_part != a and a > b):
                a, before = a_part, a
            else:
                b, before = b_part, b + 1
        if len(self.fits) > 4 * REMEMBERED:
            self.fits.clear()
        self.fits[left, right] = fits
        return fits

    def encode_word(self, word: bytes) -> list[int]:
        n = len(word)
        at = [-1] * (n + 1)
        for end, token in self.longest.iter(word.decode("latin-1")):
            start = end + 1 - self.length[token]
            if at[start] < 0 or self.length[at[start]] < self.length[token]:
                at[start] = token
        closed = bytearray(n + 1)
        taken: list[int] = []
        pos, token = 0, at[0]
        while pos < n:
            while token >= 0:
                if not closed[pos + self.length[token]] and (not taken or self.compatible(taken[-1], token)):
                    break
                token = self.shorter[token]
            if token >= 0:
                taken.append(token)
                pos += self.length[token]
                token = at[pos]
            else:
                closed[pos] = 1
                token = taken.pop()
                pos -= self.length[token]
                token = self.shorter[token]
        return [self.ids[t] for t in taken]

    def encode(self, text: str) -> tuple[np.ndarray, str]:
        """Token ids of a whole text, and the same as decimals joined by commas."""
        found = []
        for k, part in enumerate(self.split_added.split(text) if self.split_added else [text]):
            if k % 2:
                found.append(packed([self.added[part]]))
            else:
                found.extend(map(self.words.__getitem__, SPLIT.findall(part)))
        ids = np.frombuffer(b"".join(found), np.int32)
        return ids, ragged_take(self.decimals, self.decimal_bounds, ids).tobytes()[:-1].decode()

    def decode(self, ids: np.ndarray) -> str:
        return ragged_take(self.block, self.bounds, ids).tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(source: str) -> Codec:
    """One codec for each Python process and tokenizer."""
    return Codec(source)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Encode and decode every text of ``docs``.

    Keeps ``doc_id`` and returns the token ids (``ids``, left out unless
    ``with_ids``), their number, the digest of the ids and that of the decoded
    text. A null text is an empty one: no tokens. Repeated rows each give a
    row; other columns of ``docs`` are not looked at.
    """
    source = docs.sparkSession.sparkContext.broadcast(Path(tokenizer or default_tokenizer()).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(source.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                ids, counts, digests, decoded = [], [], [], []
                for text in part.column(1):
                    found, decimals = own.encode(text.as_py() or "")
                    counts.append(len(found))
                    digests.append(hashlib.sha256(decimals.encode()).hexdigest())
                    decoded.append(hashlib.sha256(own.decode(found).encode()).hexdigest())
                    if with_ids:
                        ids.append(found)
                columns = [part.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and round-trip digests of every document."""
    return tokenize(read(spark, folder, "documents"), tokenizer, with_ids=False)
