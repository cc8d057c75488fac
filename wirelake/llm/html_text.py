"""Main text of web pages by a linear-chain conditional random field.

The chain runs over a page's text blocks.  Features are the elements above a
block with their class and id words, and its length, links and punctuation;
transitions tie neighbours together.  Viterbi decoding picks the likeliest
labelling of the whole page.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelake.llm import arrays
from wirelake.llm.html_blocks import Block, blocks
from wirelake.session import ship_package


def path_features(path: tuple[tuple[str, ...], ...]) -> list[str]:
    """Tags above the block, the nearest one, and their class and id words."""
    found = {f"in {step[0]}" for step in path} | {f"named {word}" for step in path for word in step[1:]}
    return [*found, f"leaf {path[-1][0]}" if path else "no element"]


def text_features(block: Block) -> list[str]:
    text, size = block.text, len(block.text)
    found = [f"size {min(size, 1000).bit_length()}", f"linked {min(4, 4 * block.linked // size)}"]
    found.append("ends a sentence" if text[-1] in ".!?…:\"”»" else "no sentence end")
    if text[0] == "©":
        found.append("copyright")
    return found


@dataclass
class Field:
    """Weights for article text over other text, and of the transitions."""

    weights: dict[str, float] = field(default_factory=dict)
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    paths: dict[tuple, float] = field(default_factory=dict, repr=False)

    def scores(self, page: list[Block]) -> list[float]:
        get, known, out = self.weights.get, self.paths, []
        for block in page:
            score = known.get(block.path)
            if score is None:
                if len(known) > 50_000:
                    known.clear()
                score = known[block.path] = sum(get(f, 0.0) for f in path_features(block.path))
            out.append(score + sum(get(f, 0.0) for f in text_features(block)))
        return out

    def label(self, page: list[Block]) -> list[bool]:
        """The likeliest labels, by Viterbi."""
        (t00, t01), (t10, t11) = self.transitions.tolist()
        other = article = 0.0
        back = []
        for score in self.scores(page):
            from_0 = other + t00 >= article + t10
            from_1 = other + t01 > article + t11
            other, article = (other + t00 if from_0 else article + t10), (other + t01 if from_1 else article + t11) + score
            back.append((not from_0, not from_1))
        labels, now = [], article > other
        for previous in reversed(back):
            labels.append(now)
            now = previous[now]
        return labels[::-1]


def train(pages: list[tuple[str, list[bool]]], passes: int = 12, rate: float = 0.3, decay: float = 1e-4) -> Field:
    """Fit the field to labelled pages by stochastic gradient steps on the
    conditional likelihood.  A page's labels are one per text block."""
    names: dict[str, int] = {}
    data = []
    for html, labels in pages:
        found = blocks(html)
        if len(found) != len(labels):
            raise ValueError(f"{len(labels)} labels for {len(found)} blocks")
        if found:
            lists = [[names.setdefault(f, len(names)) for f in (*path_features(b.path), *text_features(b))] for b in found]
            sizes = np.array([len(x) for x in lists])
            data.append((np.concatenate(lists), np.repeat(np.arange(len(lists)), sizes), np.array(labels, int)))
    weights, moved = np.zeros(len(names)), np.full(len(names), 1e-2)
    transitions, shifted = np.zeros((2, 2)), np.full((2, 2), 1e-2)
    rng = np.random.default_rng(0)
    for _ in range(passes):
        for k in rng.permutation(len(data)):
            features, of, labels = data[k]
            n = len(labels)
            score = np.zeros((n, 2))
            score[:, 1] = np.bincount(of, weights[features], n)
            forward, backward = score.copy(), np.zeros((n, 2))
            for i in range(1, n):
                forward[i] += np.logaddexp(forward[i - 1, 0] + transitions[0], forward[i - 1, 1] + transitions[1])
            for i in range(n - 2, -1, -1):
                ahead = backward[i + 1] + score[i + 1]
                backward[i] = np.logaddexp(transitions[:, 0] + ahead[0], transitions[:, 1] + ahead[1])
            total = np.logaddexp(*forward[-1])
            wrong = labels - np.exp(forward[:, 1] + backward[:, 1] - total)
            slope = np.bincount(features, wrong[of], len(names)) - decay * weights
            moved += slope**2
            weights += rate * slope / np.sqrt(moved)
            if n > 1:
                pair = np.exp(forward[:-1, :, None] + transitions + (score + backward)[1:, None, :] - total).sum(0)
                seen = np.bincount(labels[:-1] * 2 + labels[1:], minlength=4).reshape(2, 2)
                slope = seen - pair - decay * transitions
                shifted += slope**2
                transitions += rate * slope / np.sqrt(shifted)
    return Field(dict(zip(names, weights.tolist())), transitions)


def main_text(html: str, model: Field) -> str:
    """The article's blocks in page order, one per line."""
    found = blocks(html)
    return "\n".join(b.text for b, article in zip(found, model.label(found)) if article)


def extract_text(pages: DataFrame, model: Field, html_column: str = "html", result_column: str = "text") -> DataFrame:
    """Add the main text of each whole page; a null or empty page has none.

    All rows and other columns stay; a column already named ``result_column``
    is replaced.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in arrays.slices(whole, "html"):
                texts = [main_text(h, model) if h else "" for h in batch.column("html").to_pylist()]
                yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    kept = [f"`{c}`" for c in pages.columns if c != result_column]
    rows = pages.select(F.struct(*kept).alias("row"), F.col(html_column).alias("html"))
    found = rows.mapInArrow(run, rows.select("row", F.lit("").alias("text")).schema)
    return found.select("row.*", F.col("text").alias(result_column))
