"""Passages that repeat across documents, by prefix-partitioned suffix trees.

Every word of a text starts a suffix.  Only tree nodes ``window`` words deep
or deeper matter, so suffixes are cut to that length and a node is known by
the hash of the words on its path.  Suffixes are dealt out by a short prefix
key: the least hash among the runs of ``KEY_WORDS`` words that the suffix
starts with, which neighbouring suffixes share, so they travel together as one
row.  Keys held by too many suffixes are lengthened to the whole path, which
splits them again.  Each task then sorts its suffixes into a subtree; a node
under which more than one document lies is a repeat, and belongs to the
document with the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelake.llm import arrays
from wirelake.llm.scratch import stored
from wirelake.session import ship_package

KEY_WORDS = 16
#: A key with more than one in so many of all suffixes is lengthened.
SPLIT_SHARE = 2000
LAST_ID = (1 << 63) - 1
SUFFIX_SCHEMA = "key long, id long, hash long, start int, count int, nodes binary"


class Suffixes:
    """The suffixes of a few documents: path hash, key and row of each."""

    def __init__(self, texts: pa.Array, window: int) -> None:
        words, at = arrays.word_hashes(texts)
        self.first = at[:-1]
        self.place, self.row = arrays.windows_of_rows(at, window)
        size = min(KEY_WORDS, window)
        if len(self.place):
            self.path = arrays.run_hashes(words, window)[self.place]
            self.key = arrays.sliding_min(arrays.run_hashes(words, size), window - size + 1)[self.place]
        else:
            self.path = self.key = np.zeros(0, np.uint64)


def _least_ids(path: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each suffix, the smallest document id below its node."""
    order = np.argsort(path, kind="stable")
    sorted_path = path[order]
    starts = np.flatnonzero(np.concatenate(([True], sorted_path[1:] != sorted_path[:-1])))
    least = np.empty(len(path), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(ids[order], starts), np.diff(np.append(starts, len(path))))
    return least


def _frequent_keys(rows: DataFrame, window: int) -> list[int]:
    """Keys above the share; at most ``2 * SPLIT_SHARE`` of them can exist."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in arrays.slices(whole, "text"):
                key = np.sort(Suffixes(batch.column("text"), window).key)
                if not len(key):
                    continue
                starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
                counts = np.diff(np.append(starts, len(key)))
                many = counts * 2 * SPLIT_SHARE > len(key)
                keys = np.append(key[starts][many].view(np.int64), 0)
                yield pa.record_batch([pa.array(keys), pa.array(np.append(counts[many], len(key)))], ["key", "n"])

    counts = stored(rows.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "keys")
    total = counts.where("key = 0").agg(F.sum("n")).first()[0] or 0
    return [r.key for r in counts.where(f"key != 0 and n * {2 * SPLIT_SHARE} > {total}").select("key").collect()]


def _runs(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs, given where a new run begins."""
    starts = np.flatnonzero(first)
    return starts, np.diff(np.append(starts, len(first)))


def _deal(window: int, frequent: list[int]):
    """One row per run of suffixes with a common key.

    A suffix whose node is known to belong to a smaller id among the same
    few documents is settled here; its row carries no nodes.
    """
    long_keys = np.array(sorted(frequent), np.int64).view(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in arrays.slices(whole, "text"):
                s = Suffixes(batch.column("text"), window)
                if not len(s.path):
                    continue
                ids = batch.column("id").to_numpy()
                hashes = batch.column("hash").to_numpy()
                settled = _least_ids(s.path, ids[s.row]) < ids[s.row]
                key = np.where(np.isin(s.key, long_keys), arrays.mix(s.path), s.key)
                key[settled] = 0
                change = np.ones(len(key), bool)
                change[1:] = (key[1:] != key[:-1]) | (s.row[1:] != s.row[:-1]) | (settled[1:] != settled[:-1])
                starts, counts = _runs(change)
                row, done = s.row[starts], settled[starts]
                at = np.concatenate(([0], np.cumsum(np.where(done, 0, counts))))
                spread = arrays.mix(s.path[starts] ^ arrays.mix(ids[row]))  # settled rows may go anywhere
                yield pa.record_batch(
                    [
                        pa.array(np.where(done, spread, key[starts]).view(np.int64)),
                        pa.array(ids[row]),
                        pa.array(hashes[row]),
                        pa.array((s.place[starts] - s.first[row]).astype(np.int32)),
                        pa.array(counts.astype(np.int32)),
                        arrays.binaries(s.path[~settled], at),
                    ],
                    ["key", "id", "hash", "start", "count", "nodes"],
                )

    return run


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes that also start in a document with a smaller id.

    Rows come sorted by key, so a group is complete once another key follows.
    """
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        last = int(np.searchsorted(key, key[-1]))
        if last or (kept and kept[-1].column("key")[-1].as_py() != key[0]):
            yield _repeats(pa.Table.from_batches([*kept, batch.slice(0, last)]))
            kept = []
        kept.append(batch.slice(last))
    if kept:
        yield _repeats(pa.Table.from_batches(kept))


def _repeats(rows: pa.Table) -> pa.RecordBatch:
    rows = rows.combine_chunks()
    ids, hashes, start, count = (rows.column(c).to_numpy() for c in ("id", "hash", "start", "count"))
    path, at = arrays.numbers(pa.concat_arrays(rows.column("nodes").chunks) if rows.num_rows else pa.array([], pa.binary()), np.uint64)
    held = np.diff(at)
    done = held == 0
    row = np.repeat(np.arange(len(ids)), held)
    repeated = _least_ids(path, ids[row]) < ids[row] if len(path) else np.zeros(0, bool)
    change = np.ones(len(path), bool)
    change[1:] = (row[1:] != row[:-1]) | (repeated[1:] != repeated[:-1])
    starts, counts = _runs(change)
    keep = repeated[starts]
    starts, counts = starts[keep], counts[keep]
    of = row[starts]
    return pa.record_batch(
        [
            pa.array(np.concatenate((ids[done], ids[of]))),
            pa.array(np.concatenate((hashes[done], hashes[of]))),
            pa.array(np.concatenate((start[done], start[of] + starts - at[:-1][of])).astype(np.int32)),
            pa.array(np.concatenate((count[done], counts)).astype(np.int32)),
        ],
        ["id", "hash", "start", "count"],
    )


def _cut(window: int):
    """Take the words that repeated suffixes cover out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in arrays.slices(whole, "text"):
                data, rows = arrays.text_bytes(batch.column("text"))
                starts, _, at = arrays.word_spans(data, rows)
                spans = batch.column("spans")
                row = np.repeat(np.arange(batch.num_rows), np.diff(spans.offsets.to_numpy()))
                inner = spans.flatten()
                begin = inner.field("start").to_numpy() + at[:-1][row]
                cover = np.zeros(len(starts) + 1, np.int64)
                np.add.at(cover, begin, 1)
                np.add.at(cover, begin + inner.field("count").to_numpy() + window - 1, -1)
                gone = np.cumsum(cover)[:-1] > 0
                # Blanks after a removed word go with it.
                word = np.searchsorted(starts, np.arange(len(data)), side="right") - 1 if gone.any() else None
                if word is None:
                    left, texts = np.diff(rows), data
                else:
                    stays = ~gone[word] | (word < 0)
                    stays |= np.arange(len(data)) < np.repeat(np.append(starts, len(data))[at[:-1]], np.diff(rows))
                    left = np.diff(np.concatenate(([0], np.cumsum(stays)))[rows])
                    texts = data[stays]
                text = arrays.binaries(texts, np.concatenate(([0], np.cumsum(left)))).cast(pa.string())
                removed = np.concatenate(([0], np.cumsum(gone)))
                yield pa.record_batch(
                    [batch.column("others"), text, pa.array(np.diff(at)), pa.array(removed[at[1:]] - removed[at[:-1]])],
                    ["others", "text", "n_words", "n_removed"],
                )

    return run


def _without_passages(documents: DataFrame, id_column: str, text_column: str, window: int) -> DataFrame:
    ship_package(documents.sparkSession)
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_column]
    rows = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias("id"),
        F.xxhash64(text_column).alias("hash"),
        F.col(text_column).alias("text"),
        F.struct(*others).alias("others"),
    )
    dealt = rows.select("id", "hash", "text").mapInArrow(_deal(window, _frequent_keys(rows, window)), SUFFIX_SCHEMA)
    repeats = dealt.repartition("key").sortWithinPartitions("key").mapInArrow(_subtrees, "id long, hash long, start int, count int")
    spans = repeats.distinct().groupBy("id", "hash").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    none = F.array().cast("array<struct<start:int,count:int>>")
    schema = rows.select("others", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return rows.join(spans, ["id", "hash"], "left").select("others", "text", F.coalesce("spans", none).alias("spans")).mapInArrow(_cut(window), schema)


def cut_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50) -> DataFrame:
    """Per document its id, the text left, ``n_words`` and ``n_removed``.

    A word goes if any run of ``window`` words around it also starts in a
    document with a smaller id; runs are judged on the texts as given.  Words
    are runs of characters other than ASCII blanks, unchanged.  A null text
    has no words and comes back empty.  Rows that share an id never remove
    each other's words; a null id counts as the largest.
    """
    found = _without_passages(documents, id_column, text_column, window)
    return found.select(F.col(f"others.`{id_column}`").alias(id_column), "text", "n_words", "n_removed")


def without_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50) -> DataFrame:
    """``documents`` with the words of :func:`cut_passages` taken out.

    All rows and columns stay; a null text becomes empty.
    """
    found = _without_passages(documents, id_column, text_column, window)
    return found.select(*(F.col("text").alias(c) if c == text_column else F.col(f"others.`{c}`") for c in documents.columns))
