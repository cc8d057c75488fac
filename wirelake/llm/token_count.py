"""Token counts by rank-synchronous merging of byte-pair arrays.

Pre-tokens of many texts lie end to end in flat arrays.  In each step every
pre-token applies its own lowest-ranked pair wherever it occurs, all at once;
a pre-token without a mergeable pair is done, and its surviving symbols count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelake.llm import arrays
from wirelake.llm.bpe import BYTE_LEVEL, MEMORY, NONE, Merges, merges, regex, split_specials, tokenizer_text
from wirelake.session import ship_package

#: White space next to a blank: there a text can't be cut at single blanks.
WIDE_GAP = regex.compile(r" \p{White_Space}|\p{White_Space} ")


def surviving_symbols(table: Merges, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all pre-tokens end to end, and each one's offsets."""
    data, at = table.symbols(words)
    counts = np.diff(at)
    left: list[tuple[np.ndarray, np.ndarray]] = []
    symbol = table.base[data]
    word = np.repeat(np.arange(len(words)), counts)
    last = np.zeros(len(symbol), bool)
    last[at[1:][counts > 0] - 1] = True
    rank = np.full(len(symbol), NONE, np.int32)
    inner = np.flatnonzero(~last)
    rank[inner] = table.ranks.get(symbol[inner], symbol[inner + 1])
    while len(symbol):
        starts = np.flatnonzero(np.concatenate(([True], last[:-1])))
        lengths = np.diff(np.append(starts, len(symbol)))
        least = np.minimum.reduceat(rank, starts)
        done = least == NONE
        if done.any():
            counts[word[starts[done]]] = lengths[done]
            stay = np.repeat(~done, lengths)
            left.append((word[~stay], symbol[~stay]))
            symbol, word, last, rank = symbol[stay], word[stay], last[stay], rank[stay]
            least, lengths = least[~done], lengths[~done]
            if not len(symbol):
                break
        hit = rank == np.repeat(least, lengths)
        if (hit[1:] & hit[:-1]).any():  # runs of one symbol pair up from the left
            place = np.arange(len(hit))
            before = np.maximum.accumulate(np.where(hit, -1, place))
            hit &= (place - before) % 2 == 1
        at_hit = np.flatnonzero(hit)
        symbol[at_hit] = table.made[rank[at_hit]]
        last[at_hit] = last[at_hit + 1]
        stay = np.ones(len(symbol), bool)
        stay[at_hit + 1] = False
        symbol, word, last, rank = symbol[stay], word[stay], last[stay], rank[stay]
        merged = at_hit - np.arange(len(at_hit))  # where the merged symbols are now
        near = np.concatenate((merged, merged[merged > 0] - 1))
        rank[near] = NONE
        near = near[~last[near]]
        rank[near] = table.ranks.get(symbol[near], symbol[near + 1])
    at = np.concatenate(([0], np.cumsum(counts)))
    if not left:
        return np.zeros(0, np.int32), at
    owner, tokens = (np.concatenate(x) for x in zip(*left))
    return tokens[np.argsort(owner, kind="stable")], at


class TokenCounter:
    """Counts tokens of texts, remembering the counts of their chunks."""

    def __init__(self, file: str) -> None:
        self.table, self.known = merges(file), {}

    def _chunks(self, text: str) -> list[str]:
        """Parts that the tokenizer treats independently of each other."""
        if WIDE_GAP.search(text) or text[:1] == " " or text[-1:] == " ":
            return BYTE_LEVEL.findall(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def __call__(self, texts: list[str | None]) -> list[int]:
        parts = [split_specials(t or "", self.table.specials) for t in texts]
        chunks = [[self._chunks(p) for p, _ in ps] for ps in parts]
        if len(self.known) > MEMORY:
            self.known.clear()
        new = list({c for ps in chunks for cs in ps for c in cs}.difference(self.known))
        words = [BYTE_LEVEL.findall(c) for c in new]
        _, ends = surviving_symbols(self.table, [w for ws in words for w in ws])
        at = np.concatenate(([0], np.cumsum([len(ws) for ws in words], dtype=np.int64)))
        self.known.update(zip(new, np.diff(ends[at]).tolist()))
        get = self.known.__getitem__
        return [sum(sum(map(get, cs)) for cs in c) + len(p) - 1 for c, p in zip(chunks, parts)]


@lru_cache(maxsize=1)
def counter(file: str) -> TokenCounter:
    """One counter per worker process, so that later tasks know its chunks."""
    return TokenCounter(file)


def count_tokens(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str = "byte_bpe_50k.json", folder: str | None = None
) -> DataFrame:
    """Per document its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts are those of the tokenizer file's own library without tokens added
    at the ends; the strings of special tokens inside a text count as one
    token.  A null or empty text has none.  Other columns are not read, and
    rows that repeat are counted each.
    """
    ship_package(documents.sparkSession)
    file = tokenizer_text(tokenizer, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(file)
        for whole in batches:
            for batch in arrays.slices(whole, "text"):
                texts = batch.column("text")
                n_bytes = np.diff(arrays.text_bytes(texts)[1])
                yield pa.record_batch(
                    [batch.column("id"), pa.array(n_bytes, pa.int64()), pa.array(count(texts.to_pylist()), pa.int64())], ["id", "n_bytes", "n_tokens"]
                )

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id long, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
