"""Byte-pair encoding and decoding by a tokenization automaton.

The automaton's words are the correct tokenizations: its states remember the
last token, its arcs say which token may come next.  It starts as one state
with a loop for every base symbol.  Each merge of u and v into w then adds the
arc w wherever u and v could follow each other, and takes v away behind u.
So an arc exists exactly if no merge joins what its two tokens held at their
border while both border symbols stood; following the merges of both tokens
back in time tells that.  Arcs are worked out this way when a word first needs
them.  A pre-split word has exactly one path through the automaton, and the
labels of its arcs are the word's tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelake.llm import arrays
from wirelake.llm.bpe import NONE, PairMap, WordIds, encode_stretches, merges, token_names, tokenizer_text
from wirelake.session import ship_package


#: Words remembered per worker; the automaton's tables need memory too.
WORDS_KNOWN = 300_000


class Automaton:
    """The deterministic automaton compiled from a tokenizer file."""

    def __init__(self, file: str) -> None:
        self.table = table = merges(file)
        size = len(table.vocabulary)
        self.rank = np.full(size, -1, np.int32)
        self.left, self.right = np.arange(size, dtype=np.int32), np.arange(size, dtype=np.int32)
        self.rank[table.made] = np.arange(len(table.made))
        self.left[table.made], self.right[table.made] = table.left, table.right
        self._compile_labels()

    def _compile_labels(self) -> None:
        """A trie over the base symbols of all arc labels."""
        table = self.table
        spelled: dict[int, tuple[int, ...]] = {int(t): (s,) for s, t in enumerate(table.base)}
        for left, right, made in zip(table.left.tolist(), table.right.tolist(), table.made.tolist()):
            spelled[made] = spelled[left] + spelled[right]
        nodes: dict[tuple[int, int], int] = {}
        token = [-1]
        for t, symbols in spelled.items():
            node = 0
            for s in symbols:
                following = nodes.get((node, s))
                if following is None:
                    following = nodes[node, s] = len(token)
                    token.append(-1)
                node = following
            token[node] = t
        keys = np.array(list(nodes), np.int64)
        self.labels = PairMap(keys[:, 0], keys[:, 1], np.array(list(nodes.values()), np.int32))
        self.token = np.array(token, np.int32)

    def has_arc(self, last: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Whether each token may come directly after ``last``."""
        ok = np.ones(len(last), bool)
        at, a, b = np.arange(len(last)), last, following
        until_a = np.full(len(last), NONE)  # when a merge inside its token uses up the border symbol
        until_b = until_a.copy()
        while len(at):
            crossing = self.table.ranks.get(a, b)
            joined = (crossing < until_a) & (crossing <= until_b) & (crossing != NONE)
            ok[at[joined]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~joined & ((rank_a >= 0) | (rank_b >= 0))
            at, a, b, until_a, until_b, rank_a, rank_b = (x[go] for x in (at, a, b, until_a, until_b, rank_a, rank_b))
            newer_a = rank_a >= rank_b
            until_a, a = np.where(newer_a, rank_a, until_a), np.where(newer_a, self.right[a], a)
            until_b, b = np.where(newer_a, until_b, rank_b), np.where(newer_a, b, self.left[b])
        return ok

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words end to end, and each word's offsets."""
        data, at = self.table.symbols(words)
        word = np.repeat(np.arange(len(words)), np.diff(at))
        # All labels that match somewhere, from where to where.
        begin = place = np.arange(len(data))
        node = np.zeros(len(data), np.int32)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(place):
            node = self.labels.get(node, data[place])
            go = node != NONE
            begin, place, node = begin[go], place[go], node[go]
            label = self.token[node]
            full = label >= 0
            found.append((begin[full], place[full] + 1, label[full]))
            go = place + 1 < at[word[place] + 1]
            begin, place, node = begin[go], place[go] + 1, node[go]
        begin, end, label = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        step = begin - at[word[begin]] if len(begin) else begin
        order = np.argsort(step, kind="stable")
        begin, end, label = begin[order], end[order], label[order]
        cuts = np.searchsorted(step[order], np.arange(int(step.max(initial=-1)) + 2))
        # The last token of the path to each place; ends of words stand apart from the next word's start.
        last = np.full(len(data) + 1, -1, np.int32)
        back = np.zeros(len(data) + 1, np.int64)
        for k, (x, y) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            b, e, t = begin[x:y], end[x:y], label[x:y]
            if k:
                go = last[b - 1] >= 0
                b, e, t = b[go], e[go], t[go]
                go = self.has_arc(last[b - 1], t)
                b, e, t = b[go], e[go], t[go]
            last[e - 1], back[e - 1] = t, b
        tokens, owner, turn = [], [], []
        here, of = at[1:][np.diff(at) > 0], np.flatnonzero(np.diff(at))
        k = 0
        while len(here):
            tokens.append(last[here - 1])
            owner.append(of)
            turn.append(np.full(len(of), k, np.int32))
            here = back[here - 1]
            go = here > at[of]
            here, of, k = here[go], of[go], k - 1
        if not tokens:
            return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
        owner = np.concatenate(owner)
        order = np.lexsort((np.concatenate(turn), owner))
        return np.concatenate(tokens)[order], np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(words)))))


@lru_cache(maxsize=1)
def encoder(file: str) -> WordIds:
    """One encoder per worker process, so that later tasks know its words."""
    machine = Automaton(file)
    return WordIds(lambda stretches: encode_stretches(stretches, machine.encode), machine.table.specials, WORDS_KNOWN)


def encode(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str = "word_bpe_49k.json", folder: str | None = None
) -> DataFrame:
    """Per document its id and ``ids``: token ids as little-endian unsigned
    32-bit integers.

    Ids are those of the tokenizer file's own library without tokens added at
    the ends.  A null or empty text has none; other columns are not read.
    """
    ship_package(documents.sparkSession)
    file = tokenizer_text(tokenizer, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(file)
        for whole in batches:
            for batch in arrays.slices(whole, "text", 1 << 20):
                yield pa.record_batch([batch.column("id"), arrays.binaries(*ids(batch.column("text")))], ["id", "ids"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id long, ids binary").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, ids_column: str = "ids", tokenizer: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """Add ``decoded``: the labels of the tokens, joined by blanks.

    That is what the tokenizer's library returns for a file without a decoder.
    A null list of ids gives an empty text.  All other columns stay.
    """
    ship_package(encoded.sparkSession)
    file = tokenizer_text(tokenizer, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array(token_names(file))
        for whole in batches:
            for batch in arrays.slices(whole, "ids", 1 << 20):
                ids, at = arrays.numbers(batch.column("ids"), "<u4")
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), labels.take(pa.array(ids)))
                yield pa.record_batch([batch.column("row"), pc.binary_join(lists, " ")], ["row", "decoded"])

    rows = encoded.select(F.struct("*").alias("row"), F.col(ids_column).alias("ids"))
    return rows.mapInArrow(run, rows.select("row", F.lit("").alias("decoded")).schema).select("row.*", "decoded")
