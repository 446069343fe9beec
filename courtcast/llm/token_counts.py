"""Token counts of a piece vocabulary, by merging ragged arrays in rank order.

A text is cut where no piece of the vocabulary can reach across: in front of
each run of blanks, and between two characters that no piece has side by side.
So texts without blanks fall into short parts too.  The parts of a batch's
distinct words become one flat array of symbols.  In each step, every part
merges its pair of lowest rank, all parts at once, until no part has a pair
left; the surviving symbols are its tokens.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from courtcast.llm.batches import add_columns

BLANK = "▁"  # stands for a space inside pieces
CUT = re.compile(f"{BLANK}+[^{BLANK}]*")
NO_PAIR = np.iinfo(np.int32).max
# Counts of words kept by a Python worker; beyond it the store starts anew.
MAX_STORED_WORDS = 600_000


@dataclass
class MergeTable:
    """Pieces numbered by rank, and what each pair of symbols merges into.

    Symbol numbers are ranks.  Characters that are no piece follow them: they
    have numbers of their own if some piece contains them, and otherwise share
    one number per length in bytes, as they never merge.
    """

    symbol_of_char: np.ndarray
    tokens_of_symbol: np.ndarray  # 1 for pieces, else the character's bytes
    left_right: np.ndarray  # sorted keys: left symbol * symbols + right symbol
    merged: np.ndarray
    repeatable: np.ndarray  # piece can be merged at all its places in one step
    adjacent: np.ndarray  # sorted keys of characters that some piece has side by side
    counts: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, model_file: str) -> MergeTable:
        """From a BPE model with byte fallback, a leading blank and no other rewriting."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [
            i for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        ]
        ids.sort(key=lambda i: -model.get_score(i))
        return cls.build([model.id_to_piece(i) for i in ids])

    @classmethod
    def build(cls, pieces: list[str]) -> MergeTable:
        """``pieces`` in order of rank, the first merged earliest."""
        if any(BLANK in p.lstrip(BLANK) for p in pieces):
            raise ValueError("a piece has a blank after other characters, so texts can't be cut at blanks")
        number = {p: r for r, p in enumerate(pieces)}
        for char in sorted({c for p in pieces for c in p}):
            number.setdefault(char, len(number))
        other = len(number)
        size = other + 5
        tokens = np.ones(size, np.int64)
        tokens[len(pieces):other] = [len(c.encode()) for c in list(number)[len(pieces):]]
        tokens[other:] = range(5)
        symbol = np.empty(0x110000, np.int32)
        for length, start in enumerate((0, 0x80, 0x800, 0x10000), start=1):
            symbol[start:] = other + length
        for text, at in number.items():
            if len(text) == 1:
                symbol[ord(text)] = at
        pairs = sorted(
            (number[p[:k]] * size + number[p[k:]], r)
            for r, p in enumerate(pieces)
            for k in range(1, len(p))
            if p[:k] in number and p[k:] in number
        )
        keys, merged = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        adjacent = {number[a] * size + number[b] for p in pieces for a, b in pairwise(p)}
        lowest_with = np.full(size, NO_PAIR, np.int64)
        np.minimum.at(lowest_with, keys // size, merged)
        np.minimum.at(lowest_with, keys % size, merged)
        return cls(
            symbol, tokens, keys, merged.astype(np.int32), lowest_with > np.arange(size),
            np.array(sorted(adjacent), np.int64),
        )

    def parts(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The part that each character belongs to, numbered over all words."""
        key = symbols[:-1].astype(np.int64) * len(self.tokens_of_symbol) + symbols[1:]
        at = np.minimum(np.searchsorted(self.adjacent, key), len(self.adjacent) - 1)
        return np.cumsum(np.r_[False, (self.adjacent[at] != key) | (word[1:] != word[:-1])])

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * len(self.tokens_of_symbol) + right
        at = np.searchsorted(self.left_right, key)
        at[at == len(self.left_right)] = 0
        return np.where(self.left_right[at] == key, self.merged[at], NO_PAIR)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, none of them empty."""
        totals = np.zeros(len(words), np.int64)
        if not words:
            return totals
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.symbol_of_char[codes]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        owner = self.parts(symbols, word)
        word_of_part = word[np.flatnonzero(np.diff(owner, prepend=-1))]
        while len(symbols):
            rank = np.full(len(symbols), NO_PAIR, np.int32)
            inner = np.flatnonzero(owner[1:] == owner[:-1])
            rank[inner] = self.merge_of(symbols[inner], symbols[inner + 1])
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(rank)]))
            finished = lowest == NO_PAIR
            totals += np.bincount(
                word_of_part[owner[finished]], self.tokens_of_symbol[symbols[finished]], len(words)
            ).astype(np.int64)
            hits = np.flatnonzero((rank == lowest) & ~finished)
            # In a run of overlapping pairs (a a a), every second one merges.
            order = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, order, 0))
            first = np.diff(owner[hits], prepend=-1) != 0
            # Where a merge can open a pair of still lower rank, only the
            # leftmost place merges, so that the new pair comes next.
            hits = hits[((order - run) % 2 == 0) & (self.repeatable[lowest[hits]] | first)]
            symbols[hits] = lowest[hits]
            kept = ~finished
            kept[hits + 1] = False
            symbols, owner = symbols[kept], owner[kept]
        return totals

    def count_texts(self, texts: list[str | None]) -> list[int]:
        cuts = [CUT.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        if len(self.counts) > MAX_STORED_WORDS:
            self.counts.clear()
        new = list(set().union(*cuts).difference(self.counts))
        self.counts.update(zip(new, self.count(new).tolist(), strict=True))
        return [sum(map(self.counts.__getitem__, c)) for c in cuts]


def token_counts(df: DataFrame, model_file: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of each whole text.

    Equal to encoding with the model's own library, without begin or end
    tokens.  Null and empty texts have 0 tokens.  The vocabulary file is read
    where the job is started and sent to the workers.
    """
    table = df.sparkSession.sparkContext.broadcast(MergeTable.read(model_file))

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(table.value.count_texts(texts.to_pylist()), pa.int64())]

    return add_columns(df, text, [T.StructField(out, T.LongType())], compute)
