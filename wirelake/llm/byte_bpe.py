"""Byte-level BPE ids and back, by dynamic programming over prefixes.

Every prefix of a byte string has exactly one encoding, so exactly one token
can come last in it.  That token is stored for each prefix.  It is the one
token among those that end there which also stays apart from the last token of
the prefix before it, so each step looks back over one token and never at the
whole string.  Stored tokens stay right when bytes are appended, and an edit
changes only those near it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelake.llm import arrays
from wirelake.llm.bpe import BYTE_LEVEL
from wirelake.session import ship_package

#: Longer texts are split into words piece by piece, to bound memory.
PIECE_CHARS = 1 << 18
#: Words and pairs of tokens that a worker remembers before it starts over
#: (about 40 MB each).
WORDS_KNOWN, PAIRS_KNOWN = 200_000, 200_000


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """The tokens of a rank file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


class Vocabulary:
    """Tokens by rank, and the two tokens that each is merged from.

    ``halves`` is empty for single bytes and for tokens that merging never
    makes; those stand only for a word that equals them.
    """

    def __init__(self, ranks: dict[bytes, int], halves: dict[int, tuple[int, int]] | None = None) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves = {} if halves is None else halves
        self.longest, self.end = max(map(len, ranks)), max(ranks.values()) + 1
        self.apart: dict[tuple[int, int], bool] = {}
        if halves is None:
            self._find_halves()

    def _find_halves(self) -> None:
        for token, rank in sorted(self.ranks.items(), key=lambda x: x[1]):
            for cut in range(1, len(token)):
                a, b = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if a is not None and b is not None and self._made(a) and self._made(b) and self._stay_apart(a, b, rank):
                    self.halves[rank] = (a, b)
                    break

    def _made(self, rank: int) -> bool:
        return rank in self.halves or len(self.tokens[rank]) == 1

    def _stay_apart(self, a: int, b: int, limit: int) -> bool:
        """Whether merges below rank ``limit`` turn the bytes of two tokens into
        just these tokens.

        Undoes their merges, latest first.  No token that would have formed
        earlier may fit across the border at any time.  Of equal merges the
        left one comes first.
        """
        while True:
            across = self.ranks.get(self.tokens[a] + self.tokens[b])
            if across is not None and across < limit:
                return False
            if a not in self.halves and b not in self.halves:
                return True
            if a in self.halves and (a > b or b not in self.halves):
                limit, a = a, self.halves[a][1]
            else:
                limit, b = b + 1, self.halves[b][0]

    def follows(self, a: int, b: int) -> bool:
        """Whether token ``b`` can come right after token ``a``."""
        found = self.apart.get((a, b))
        if found is None:
            if len(self.apart) > PAIRS_KNOWN:
                self.apart.clear()
            found = self.apart[a, b] = self._stay_apart(a, b, self.end)
        return found

    @property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds the tokens that end at each byte, longest first."""
        if not hasattr(self, "_automaton"):
            self._automaton = ahocorasick.Automaton()
            for token, rank in self.ranks.items():
                if self._made(rank):
                    self._automaton.add_word(token.decode("latin-1"), (len(token), rank))
            self._automaton.make_automaton()
        return self._automaton


class PrefixTokens:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored stays."""
        self.data += more
        self.last += self._last_tokens(self.last, self.data, len(self.data))

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``.

        Works out tokens from there on until as many in a row as the longest
        token has bytes are as before: later ones can't differ.
        """
        old, reach = self.last[end:], self.vocabulary.longest
        self.data = self.data[:start] + new + self.data[end:]
        last = self.last[:start]
        last += self._last_tokens(last, self.data, start + len(new))
        done = 0
        while done < len(old):
            step = self._last_tokens(last, self.data, min(len(self.data), len(last) + reach))
            last += step
            done += len(step)
            if step == old[done - len(step) : done]:
                break
        self.last = last + old[done:]

    def _last_tokens(self, last: list[int], data: bytes, end: int) -> list[int]:
        """The last tokens of the prefixes after those in ``last``, up to ``end``."""
        known = len(last)
        first = max(0, known - self.vocabulary.longest + 1)
        tokens = last[first:] + [-1] * (end - known)
        before = last[first - 1] if first else -1
        for place, (size, token) in self.vocabulary.automaton.iter(data[first:end].decode("latin-1")):
            if tokens[place] == -1:
                at = place - size
                previous = tokens[at] if at >= 0 else before
                if (at < 0 and not first) or self.vocabulary.follows(previous, token):
                    tokens[place] = token
        return tokens[known - first :]

    def ids(self) -> list[int]:
        """The ids of all tokens, found from the end."""
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at - 1])
            at -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class WordIds(dict):
    """Each word's ids as little-endian 32-bit numbers, worked out when first needed."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = PrefixTokens(self.vocabulary, data).ids() if whole is None else [whole]
        found = self[word] = b"".join(i.to_bytes(4, "little") for i in ids)
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text, each word of the split pattern by itself."""
        parts = []
        for words in split_words(text):
            if len(self) > WORDS_KNOWN:
                self.clear()
            parts.append(b"".join([self[word] for word in words]))
        return b"".join(parts)


def split_words(text: str, size: int = PIECE_CHARS) -> Iterator[list[str]]:
    """The words of a text, in lists for pieces of about ``size`` characters.

    Pieces end before white space that follows something else, where a word
    always ends.
    """
    start = 0
    while start < len(text):
        end = min(start + size, len(text))
        while end < len(text) and not (text[end].isspace() and not text[end - 1].isspace()):
            end += 1
        yield BYTE_LEVEL.findall(text, start, end)
        start = end


@lru_cache(maxsize=2)
def _word_ids(ranks: tuple[tuple[bytes, int], ...], halves: tuple[tuple[int, tuple[int, int]], ...]) -> WordIds:
    return WordIds(Vocabulary(dict(ranks), dict(halves)))


def encode(documents: DataFrame, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, as the rank file ``name`` gives them.

    Returns one row per input row: ``doc_id`` and ``ids`` (little-endian
    unsigned 32-bit numbers).  A null text counts as empty and has no ids;
    strings of special tokens are ordinary text.  Other columns are not read,
    and rows that repeat an id each keep their own ids.
    """
    ship_package(documents.sparkSession)
    vocabulary = Vocabulary(read_ranks(name, folder))
    tables = tuple(vocabulary.ranks.items()), tuple(vocabulary.halves.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(*tables)
        for whole in batches:
            for batch in arrays.slices(whole, "text", 1 << 20):
                ids = [words.encode(text or "") for text in batch.column("text").to_pylist()]
                yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> DataFrame:
    """The bytes that ``ids`` stand for, as ``decoded`` beside ``doc_id`` and ``ids``.

    Null ids give no bytes; an id that the vocabulary lacks fails the job.
    """
    ship_package(encoded.sparkSession)
    tokens = {rank: token for token, rank in read_ranks(name, folder).items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in arrays.slices(whole, "ids", 1 << 20):
                ids, at = arrays.numbers(batch.column("ids"), "<u4")
                parts = [tokens[i] for i in ids.tolist()]
                texts = [b"".join(parts[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
