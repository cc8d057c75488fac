"""The trie of all conversation prefixes, by van Emde Boas recursion.

Training or serving conversations that begin alike repeats work; the trie shows
how much.  Sequences of turns are cut at half their greatest length.  The cut
prefix is given a name, under which the lower half continues: lower halves with
one name form a tree of their own.  Upper trie and lower trees are then cut in
the same way, all at once, until every piece is a single turn, a node.  Equal
pieces merge at each cut, so a prefix that a third of all conversations share
costs no more than any other.  On the way back, totals of the lower trees are
grafted onto every node of the upper trie above them.

The number of passes grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirelake.llm.scratch import stored
from wirelake.session import ship_package

#: Conversation ids written out in one text: at most so many.
IDS_IN_TEXT = 1 << 16


def _short(data: Column) -> Column:
    """A name of 16 bytes for any bytes or text."""
    return F.substring(F.unhex(F.sha2(data, 256)), 1, 16)


def _longer(name: Column, turn: Column) -> Column:
    """The name of a prefix with one more turn."""
    return _short(F.concat(name, turn["text"]))


def _prefix_name(name: Column, turns: Column) -> Column:
    """The name of a prefix with all of ``turns`` added."""
    return F.aggregate(turns, name, _longer)


def _names(name: Column, turns: Column) -> Column:
    """The names of all prefixes from one turn more to all of ``turns``."""
    start = F.array(name)
    grown = F.aggregate(turns, start, lambda names, turn: F.concat(names, F.array(_longer(F.element_at(names, -1), turn))))
    return F.slice(grown, 2, F.size(turns))


def conversations_of_turns(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and the ``turns`` of each conversation, as names and word counts."""
    text = F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.col("turn").isNotNull().alias("given"),
        F.col("turn").alias("turn"),
        _short(F.concat(F.sha2(F.coalesce("role", F.lit("")), 256), F.sha2(text, 256))).alias("text"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    rows = turns.select("conv_id", turn.alias("turn"))
    if ids is not None:  # a row without a turn for each
        rows = rows.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    found = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return found.select("conv_id", F.transform("turns", lambda t: F.struct(t["text"], t["words"])).alias("turns"))


def _halves(pieces: DataFrame, half: int) -> tuple[DataFrame, DataFrame]:
    """Cut pieces after ``half`` turns and merge equal ones.

    Returns the pieces, and for each cut the name below it with the names of
    the prefixes above it in the same piece.
    """
    upper = F.slice("turns", 1, half)
    long = pieces.where(F.size("turns") > half).withColumn("above", _names(F.col("tree"), upper))
    lower = long.select(
        F.element_at("above", -1).alias("tree"), (F.col("depth") + half).alias("depth"), F.expr(f"slice(turns, {half + 1}, size(turns))").alias("turns"), "n_convs", "conv_id"
    )
    cut = pieces.select("tree", "depth", upper.alias("turns"), "n_convs", "conv_id").unionByName(lower)
    merged = cut.groupBy("tree", "depth", "turns").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    cuts = long.select(F.element_at("above", -1).alias("tree"), "above").groupBy("tree").agg(F.first("above").alias("above"))
    return merged, cuts


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per name over its texts of ids, which arrive in order."""
    name, digest = None, None
    for batch in batches:
        names, digests = [], []
        for new, text in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist()):
            if new != name:
                if name is not None:
                    names.append(name), digests.append(digest.hexdigest())
                name, digest = new, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.record_batch([pa.array(names, pa.binary()), pa.array(digests, pa.string())], ["name", "ends_sha256"])
    if name is not None:
        yield pa.record_batch([pa.array([name], pa.binary()), pa.array([digest.hexdigest()])], ["name", "ends_sha256"])


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """``name, ends_sha256``: a hash of the ids of the conversations that end there.

    A hash needs all its ids in order.  They are first written out in texts of
    at most ``IDS_IN_TEXT``, so that one task reads few rows even for a name
    that a third of all conversations end with, and holds one at a time.
    """
    texts = ends.groupBy("name", F.floor(F.col("conv_id") / IDS_IN_TEXT).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("text")
    )
    return texts.repartition("name").sortWithinPartitions("name", "part").select("name", "text").mapInArrow(_hash_ids, "name binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``
    (``conv_id, turn, role, text``), the empty one included.

    Turns follow ``turn``, null first; equal ones follow a fixed order of their
    contents.  A null role or text counts as empty.  ``ids`` may name
    conversations that have no turns.  Rows without a ``conv_id`` and other
    columns are left out; repeated rows are turns of their own.  Without any
    conversation there is no row.

    ``conv_id`` is the least conversation that begins so, ``depth`` the number
    of turns, ``parent_conv_id`` the ``conv_id`` one turn up, ``n_convs`` the
    number of conversations and ``n_children`` that of different next turns.
    ``n_leaves`` counts the beginnings below (or this one) that nothing
    continues.  ``saved_tokens`` sums, over this beginning and all below, the
    words of the last turn times the conversations that repeat it.
    ``ends_sha256`` hashes the ids of the conversations that end here.

    One conversation's turns are held at once, as 24 bytes each.
    """
    ship_package(turns.sparkSession)
    root = F.unhex(F.lit("00" * 16))
    convs = stored(conversations_of_turns(turns, ids), "conversations")
    whole = convs.groupBy("turns").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    pieces = stored(whole.select(root.alias("tree"), F.lit(0).alias("depth"), "turns", "n_convs", "conv_id").where(F.size("turns") > 0), "pieces")
    longest = pieces.agg(F.max(F.size("turns"))).first()[0] or 0

    size, cuts = 1 << max(longest - 1, 0).bit_length(), {}
    while size > 1:
        size //= 2
        pieces, above = _halves(pieces, size)
        pieces, cuts[size] = stored(pieces, "pieces"), above
    turn = F.col("turns")[0]
    nodes = pieces.select(
        _longer(F.col("tree"), turn).alias("name"), F.col("tree").alias("parent"), (F.col("depth") + 1).alias("depth"), "conv_id", "n_convs", turn["words"].alias("words")
    )
    top = convs.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    top = top.select(root.alias("name"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.unionByName(top).join(children, "name", "left").fillna(0, ["n_children"]), "nodes")

    totals = nodes.select("name", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = [F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")]
    for half in sorted(cuts):
        # Totals now cover pieces of this size: add those of each lower tree to all nodes above it.
        lower = totals.where((F.col("depth") - 1) % (2 * half) == half).groupBy(F.col("parent").alias("tree")).agg(*sums)
        grafts = lower.join(cuts[half], "tree").select(F.explode("above").alias("name"), "n_leaves", "saved_tokens")
        added = grafts.groupBy("name").agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        totals = totals.join(added, "name", "left").select(
            "name", "parent", "depth", (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"), (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens")
        )
        totals = stored(totals, "totals")
    at_root = totals.where("depth <= 1").groupBy(root.alias("name")).agg(*sums)
    totals = totals.where("depth > 0").select("name", "n_leaves", "saved_tokens").unionByName(at_root)

    ends = _hashed_ends(convs.select(_prefix_name(root, F.col("turns")).alias("name"), "conv_id"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "name")
        .join(ends, "name", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
