"""Best-fit packing of tokenized documents into sequences of equal capacity.

Only the histogram of lengths reaches one machine.  Patterns of a few lengths
that fill a sequence exactly are fitted to it by non-negative least squares;
their repeat counts are rounded down, and what is left is packed best-fit,
again as patterns with counts.  Each document then finds its place from its
rank among the documents of its length.  Tasks count ranks as they write the
documents, so that token ids are written once and need no sorting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wirelake.llm import arrays
from wirelake.llm.bpe import WordIds, encode_stretches, merges, tokenizer_text
from wirelake.llm.scratch import stored
from wirelake.llm.token_count import surviving_symbols
from wirelake.session import bounded_broadcast, ship_package

CAPACITY = 4096
#: At most so many counts of a task's lengths are broadcast; beyond, the join shuffles.
BROADCAST_COUNTS = 500_000
PIECE = StructType().add("id", "long").add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")


def candidate_patterns(histogram: np.ndarray, capacity: int, per_size: int = 6000) -> np.ndarray:
    """Patterns of two to six lengths that add up to ``capacity``, zero-padded.

    All but the last length are drawn in proportion to the histogram, from a
    fixed seed; the last one is what is missing, if a document has it.
    """
    rng = np.random.default_rng(0)
    share = histogram / histogram.sum()
    lengths = np.arange(len(histogram))
    found = []
    for size in range(2, 7):
        drawn = rng.choice(lengths, (per_size * size, size - 1), p=share)
        missing = capacity - drawn.sum(1)
        ok = (missing > 0) & (missing < len(histogram))
        ok[ok] = histogram[missing[ok]] > 0
        rows = np.zeros((int(ok.sum()), 6), np.int64)
        rows[:, : size - 1], rows[:, size - 1] = drawn[ok], missing[ok]
        found.append(np.sort(rows, axis=1)[:, ::-1])
    return np.unique(np.concatenate(found), axis=0)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeat counts that fit the histogram in the least-squares sense and are
    not negative, by multiplicative updates."""
    width = len(histogram)
    filled = patterns > 0

    def uses(counts: np.ndarray) -> np.ndarray:
        return np.bincount(patterns[filled], np.broadcast_to(counts[:, None], patterns.shape)[filled], width)

    def back(values: np.ndarray) -> np.ndarray:
        return np.where(filled, values[patterns], 0).sum(1)

    counts = np.ones(len(patterns)) * histogram.sum() / max(1, filled.sum())
    target = back(histogram.astype(float))
    for _ in range(steps):
        counts *= target / np.maximum(back(uses(counts)), 1e-12)
    return counts


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Pack a histogram of lengths best-fit, longest first, as patterns with
    repeat counts.  Each pattern uses up a length, so they stay few."""
    left = left.copy()
    packed = []
    while left.any():
        room, pattern, free = capacity, [], left.copy()
        while room > 0:
            fits = np.flatnonzero(free[: room + 1])
            if not len(fits):
                break
            pattern.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= int(fits[-1])
        uses = np.bincount(pattern, minlength=len(left))
        times = int((left[uses > 0] // uses[uses > 0]).min())
        left -= uses * times
        packed.append((pattern, times))
    return packed


def plan(histogram: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """All patterns with repeat counts that together use every length as often
    as it occurs."""
    left = histogram.astype(np.int64).copy()
    packed = [([capacity], int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    if left.sum() > 1:
        patterns = candidate_patterns(left, capacity)
        if len(patterns):
            counts = np.floor(fit_counts(patterns, left) + 1e-9).astype(np.int64)
            for k in np.argsort(-counts):  # a rounded fit may still ask for more than there is
                uses = np.bincount(patterns[k][patterns[k] > 0], minlength=len(left))
                times = min(int(counts[k]), int((left[uses > 0] // uses[uses > 0]).min()))
                if times > 0:
                    left -= uses * times
                    packed.append((patterns[k][patterns[k] > 0].tolist(), times))
    return packed + best_fit(left, capacity)


def places(packed: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """For each length and range of ranks the first sequence and the offset."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in packed:
        offset = 0
        for length in pattern:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"length": table[:, 0], "rank": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def _ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put each row in a struct, with its length, the number of the task and
    the row's rank among the task's rows of that length."""
    part = TaskContext.get().partitionId()
    seen = np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        length = batch.column("length").to_numpy().astype(np.int64)
        counts = np.bincount(length, minlength=len(seen))
        seen = np.pad(seen, (0, len(counts) - len(seen)))
        order = np.argsort(length, kind="stable")
        rank = np.empty(len(length), np.int64)
        rank[order] = np.arange(len(length)) - (np.cumsum(counts) - counts)[length[order]]
        rank += seen[length]
        seen += counts
        row = pa.StructArray.from_arrays(batch.columns, fields=list(batch.schema))
        yield pa.record_batch([row, pa.array(length), pa.array(np.full(len(length), part, np.int32)), pa.array(rank)], ["row", "length", "part", "rank"])


def _ranked_schema(row: StructType) -> StructType:
    return StructType().add("row", row).add("length", "long").add("part", "integer").add("rank", "long")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset``.

    Needs the column ``length``, from 1 to ``capacity``.  Sequences have no
    gaps from offset 0 on.  All rows and other columns stay.
    """
    ship_package(pieces.sparkSession)
    return _placed(stored(pieces.mapInArrow(_ranked, _ranked_schema(pieces.schema)), "ranks"), capacity)


def _placed(rows: DataFrame, capacity: int) -> DataFrame:
    """The rows of a stored table of :func:`_ranked`, each with its place."""
    counts = stored(rows.groupBy("length", "part").count(), "counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("count")).collect():  # at most ``capacity`` rows
        histogram[row["length"]] = row["count"]
    slots = places(plan(histogram, capacity))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = rows.join(bounded_broadcast(counts, BROADCAST_COUNTS), ["length", "part"]).select("row", "length", (F.col("rank") + F.col("before")).alias("rank"))

    key = slots["length"] << 44 | slots["rank"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        k = np.searchsorted(key, lengths << 44 | ranks, side="right") - 1
        return pd.DataFrame({"sequence_id": slots["sequence"][k] + ranks - slots["rank"][k], "offset": slots["offset"][k]})

    return ranked.select("row", place("length", "rank").alias("place")).select("row.*", "place.*")


@lru_cache(maxsize=1)
def _encoder(file: str) -> WordIds:
    """One encoder per worker process, so that later tasks know its words."""
    table = merges(file)
    return WordIds(lambda stretches: encode_stretches(stretches, partial(surviving_symbols, table)), table.specials)


def _cut(file: str, capacity: int, end_token: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(file)
        for whole in batches:
            for batch in arrays.slices(whole, "text"):
                ids, at = encode(batch.column("text"))
                ids = np.insert(ids, at[1:], end_token)
                sizes = np.diff(at) + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - (np.cumsum(pieces) - pieces)[row]
                length = np.minimum(capacity, sizes[row] - piece * capacity)
                yield pa.record_batch(
                    [
                        batch.column("id").take(pa.array(row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(piece * capacity),
                        pa.array(length),
                        arrays.binaries(ids, np.concatenate(([0], np.cumsum(length)))),
                    ],
                    ["id", "piece", "start", "length", "ids"],
                )

    return run


def packed_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    end_token: int = 1,
    tokenizer: str = "word_bpe_49k.json",
    folder: str | None = None,
) -> DataFrame:
    """Tokenize documents, end each with ``end_token``, cut the longer ones and
    pack all pieces into sequences.

    Returns per piece the document's id, ``piece`` from 0, ``start`` (ids of
    the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit integers), ``sequence_id`` and ``offset``.  A sequence is the
    ``ids`` of its pieces in order of ``offset``.  Only documents of more than
    ``capacity`` ids are cut.  A null text counts as empty: its one piece
    holds the end token.
    """
    ship_package(documents.sparkSession)
    cut = _cut(tokenizer_text(tokenizer, folder), capacity, end_token)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ranked = rows.mapInArrow(lambda batches: _ranked(cut(batches)), _ranked_schema(PIECE))
    return _placed(stored(ranked, "pieces"), capacity).withColumnRenamed("id", id_column)
