"""Byte-level BPE encoding over a trie of words, and decoding.

The encoding of a prefix is its last token after the encoding of what stands
before that token.  So each node of the trie needs only its last token and the
byte at which that token begins.

The trie of a batch is its distinct words in sorted order, each adding the nodes
beyond the prefix that it shares with the word before.  Going through them walks
the trie depth first, with only the current branch's nodes in memory, and
encodes each shared prefix once.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from courtcast.llm.batches import add_columns

# How byte-level BPE cuts a text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Encodings of words that a Python worker keeps between batches.
MAX_STORED_WORDS = 250_000


def printable_bytes() -> dict[str, int]:
    """The characters that vocabulary files write for the 256 bytes."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """Tokens, their merge ranks, and encodings of words seen so far."""

    token_bytes: list[bytes]  # by id
    ids: dict[bytes, int]  # of ordinary tokens
    ranks: dict[tuple[bytes, bytes], int]
    specials: dict[str, int]  # strings that are one token wherever they occur

    def __post_init__(self) -> None:
        self.endings = {t[i:] for t in self.ids for i in range(len(t))}
        self.special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")"
        ) if self.specials else None
        self.follows: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}  # packed token ids

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte = printable_bytes()
        raw = lambda s: bytes(byte[c] for c in s)
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in specials}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        size = 1 + max([*ids.values(), *specials.values()])
        tokens = [b""] * size
        for token, i in [*ids.items(), *((s.encode(), i) for s, i in specials.items())]:
            tokens[i] = token
        return cls(tokens, ids, {(raw(a), raw(b)): r for r, (a, b) in enumerate(merges)}, specials)

    def merge(self, text: bytes) -> list[bytes]:
        """Plain merging in rank order, for the few bytes of two tokens."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves these two neighbouring tokens as they are."""
        pair = left << 32 | right
        if (known := self.follows.get(pair)) is None:
            a, b = self.token_bytes[left], self.token_bytes[right]
            known = self.follows[pair] = self.merge(a + b) == [a, b]
        return known

    def last_token(self, word: bytes, end: int, last: list[int]) -> tuple[int, int]:
        """The last token of ``word[:end]`` and its first byte; ``last`` has those of shorter prefixes.

        Only one token that ends there can follow what stands before it.
        """
        start = end - 1
        while start >= 0 and (piece := word[start:end]) in self.endings:
            token = self.ids.get(piece)
            if token is not None and (start == 0 or self.can_follow(last[start], token)):
                return token, start
            start -= 1
        raise ValueError(f"no token ends {word[:end]!r}; the vocabulary lacks single bytes")

    def walk(self, words: list[bytes]) -> Iterator[bytes]:
        """Packed token ids of each of the sorted ``words``."""
        last, starts, before = [-1], [0], b""  # nodes of the current branch, the root first
        token_of, follows = self.ids.get, self.follows.get
        for word in words:
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:], starts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # Most often the last token of the shorter prefix gets longer.
                start = starts[-1]
                token = token_of(word[start:end])
                if token is None or start and not follows(last[start] << 32 | token):
                    token, start = self.last_token(word, end, last)
                last.append(token)
                starts.append(start)
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end = starts[end]
            yield array("i", ids[::-1]).tobytes()
            before = word

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, packed as 32-bit numbers."""
        if len(self.words) > MAX_STORED_WORDS:
            self.words.clear()
        cut = []
        for text in texts:
            if self.special and text and self.special.search(text):
                parts = self.special.split(text)
                cut.append([w for i, p in enumerate(parts) for w in ([p] if i % 2 else WORD.findall(p))])
                self.words.update((p, array("i", [self.specials[p]]).tobytes()) for p in parts[1::2])
            else:
                cut.append(WORD.findall(text or ""))
        new = sorted(set().union(*cut).difference(self.words))  # the same order as that of their bytes
        self.words.update(zip(new, self.walk([w.encode() for w in new]), strict=True))
        return [b"".join(map(self.words.__getitem__, c)) for c in cut]


def id_lists(packed: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def texts_of(arrays: pa.ListArray, token_bytes: list[bytes]) -> pa.Array:
    of = token_bytes.__getitem__
    flat = arrays.flatten().to_numpy().tolist()
    ends = np.cumsum([0, *pc.list_value_length(arrays).fill_null(0).to_pylist()]).tolist()
    return pa.array([b"".join(map(of, flat[a:b])).decode("utf-8", "replace") for a, b in pairwise(ends)], pa.string())


def encode(
    df: DataFrame,
    vocabulary_file: str,
    text: str = "text",
    out: str = "token_ids",
    exact: str | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """``df`` with the token ids of each whole text, as array of int.

    Equal to the vocabulary's own library without added begin or end tokens.
    Special strings inside a text become their one special token.  Null and
    empty texts have no ids.

    With ``exact``, each text's ids are decoded again in the same pass, and a
    column of that name tells whether they give the text (null: empty).  Without
    ``keep_text``, the result leaves out the texts.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary_file))

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids = id_lists(vocabulary.value.encode(texts.to_pylist()))
        if exact is None:
            return [ids]
        return [ids, pc.equal(texts_of(ids, vocabulary.value.token_bytes), texts.fill_null(""))]

    fields = [T.StructField(out, T.ArrayType(T.IntegerType()))]
    return add_columns(df, text, fields + ([T.StructField(exact, T.BooleanType())] if exact else []), compute, keep_text)


def decode(df: DataFrame, vocabulary_file: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``df`` with the text that each array of token ids stands for; null gives empty text.

    Bytes that are no valid text become U+FFFD.
    """
    tokens = df.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary_file).token_bytes)
    return add_columns(
        df, ids, [T.StructField(out, T.StringType())], lambda arrays: [texts_of(arrays, tokens.value)]
    )
