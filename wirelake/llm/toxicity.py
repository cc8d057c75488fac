"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digit spellings
read as plain letters, invisible characters dropped.  The lexicon holds word
beginnings that labelled toxic documents use more often than others, weighted
by how much more.  One Aho-Corasick pass finds them all; hits inside an
exception phrase don't count.  The weight per word of the text then gives a
probability by a fitted logistic curve.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelake.llm import arrays
from wirelake.llm.scratch import stored
from wirelake.session import ship_package

#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("асԁеһіјкмопрԛѕтuѵԝхуαεικνορτυχ", "acdehijkmonpqstuvwxyaeiknoptux"))
#: Digits and signs used in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Soft hyphen, zero-width characters and joiners.
INVISIBLE = "­​‌‍⁠﻿"
FOLD = str.maketrans({**HOMOGLYPHS, **SUBSTITUTES, **{chr(0xFF41 + k): chr(97 + k) for k in range(26)}, **dict.fromkeys(INVISIBLE)})
#: Phrases in which an otherwise insulting word is harmless.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "idiot proof", "idiot-proof", "clown fish", "stupid question")
WORDS = regex.compile(r"\p{L}+")
SHORTEST, LONGEST = 4, 9


def fold(text: str) -> str:
    return text.lower().translate(FOLD)


@dataclass
class Lexicon:
    """Weights of word beginnings, exception phrases and the logistic curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = 0.0

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if len(found):
            found.make_automaton()
        return found

    def probability(self, density: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.offset + self.slope * density))))


def density(text: str, matcher: ahocorasick.Automaton) -> float:
    """Logarithm of the lexicon weight per hundred words."""
    folded = fold(text)
    longest: dict[int, tuple[int, float]] = {}
    harmless = []
    if len(matcher):
        for end, (size, weight) in matcher.iter(folded):
            start = end - size + 1
            if weight is None:
                harmless.append((start, end))
            elif not (start and folded[start - 1].isalpha()):
                longest[start] = max(longest.get(start, (0, 0.0)), (size, weight))
    if harmless:
        longest = {s: x for s, x in longest.items() if not any(a <= s and s + x[0] - 1 <= b for a, b in harmless)}
    total = sum(weight for _, weight in longest.values())
    return math.log(0.05 + max(0.0, 100 * total / (folded.count(" ") + folded.count("\n") + 5)))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of either label have each word beginning, and how
    often in all."""
    for whole in batches:
        for batch in arrays.slices(whole, "text"):
            seen: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = Counter(WORDS.findall(fold(text or "")))
                terms: Counter[str] = Counter({"": sum(words.values())})
                for word, n in words.items():
                    for size in range(SHORTEST, min(len(word), LONGEST) + 1):
                        terms[word[:size]] += n
                for term, n in terms.items():
                    counts = seen[term]
                    counts[toxic] += 1
                    counts[2 + toxic] += n
            columns = list(zip(*seen.values())) or [()] * 4
            yield pa.record_batch([pa.array(list(seen), pa.string()), *(pa.array(c, pa.int64()) for c in columns)], ["term", "d0", "d1", "n0", "n1"])


def _weigh(counts: DataFrame, max_terms: int) -> dict[str, float]:
    """Terms clearly more frequent in toxic documents, with log rate ratios."""
    totals = counts.where("term = ''").first()
    if totals is None or not totals.d0 or not totals.d1:
        return {}
    # Difference of the two shares of documents in standard errors.
    share = f"(d0 + d1) / {totals.d0 + totals.d1}"
    error = f"sqrt({share} * (1 - {share}) * {1 / totals.d0 + 1 / totals.d1})"
    scored = counts.where("term != '' and d1 >= 3").selectExpr(
        "term",
        f"(d1 / {totals.d1} - d0 / {totals.d0}) / ({error} + 1e-9) as z",
        f"ln((n1 + 0.5) / {totals.n1}) - ln((n0 + 0.5) / {totals.n0}) as weight",
    )
    rows = scored.where("z > 4 and weight > 1").orderBy(F.desc("z"), "term").limit(max_terms).collect()
    weights = {r.term: r.weight for r in rows}
    return {t: w for t, w in weights.items() if not any(abs(w - weights.get(t[:k], 99)) < 0.5 for k in range(SHORTEST, len(t)))}


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one value, by Newton steps."""
    if not len(x) or y.min() == y.max():
        return 1.0, 0.0
    design, beta = np.column_stack((x, np.ones(len(x)))), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (p - y) + 1e-3 * beta
        beta -= np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_labelled: int = 12_000, max_terms: int = 5_000) -> Lexicon:
    """Learn a lexicon from labelled documents.

    ``labels`` has the document's id and ``toxic`` (0 or 1; other values are
    not used).  At most ``max_labelled`` labels are used, chosen by a hash of
    the id, and at most ``max_terms`` terms kept.
    """
    ship_package(documents.sparkSession)
    chosen = (
        labels.select(F.col(id_column).cast("long").alias("label_id"), F.col("toxic").cast("int").alias("toxic"))
        .where("label_id is not null and toxic in (0, 1)")
        .orderBy(F.xxhash64("label_id"), "label_id", "toxic")
        .limit(max_labelled)
    )
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = rows.join(F.broadcast(chosen), F.col("id") == F.col("label_id")).select("text", "toxic")
    counts = known.mapInArrow(_term_counts, "term string, d0 long, d1 long, n0 long, n1 long").groupBy("term").agg(*(F.sum(c).alias(c) for c in ("d0", "d1", "n0", "n1")))
    lexicon = Lexicon(_weigh(stored(counts.where("d1 >= 3"), "terms"), max_terms))

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            yield pa.record_batch([pa.array([density(t or "", matcher) for t in batch.column("text").to_pylist()], pa.float64()), batch.column("toxic")], ["x", "y"])

    points = known.mapInArrow(densities, "x double, y int").limit(2 * max_labelled).toPandas()
    lexicon.slope, lexicon.offset = _fit_curve(points.x.to_numpy(float), points.y.to_numpy(float))
    return lexicon


def score(documents: DataFrame, lexicon: Lexicon, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the toxicity of each whole text, from 0 to 1.

    A null text scores like an empty one.  All rows and other columns stay; a
    column already named ``score_column`` is replaced.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for whole in batches:
            for batch in arrays.slices(whole, "text"):
                found = [lexicon.probability(density(t or "", matcher)) for t in batch.column("text").to_pylist()]
                yield pa.record_batch([batch.column("row"), pa.array(found, pa.float64())], ["row", "score"])

    kept = [f"`{c}`" for c in documents.columns if c != score_column]
    rows = documents.select(F.struct(*kept).alias("row"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(run, rows.select("row", F.lit(0.0).alias("score")).schema)
    return found.select("row.*", F.col("score").alias(score_column))


def without_toxic(documents: DataFrame, lexicon: Lexicon, text_column: str = "text", reject_from: float = 0.5) -> DataFrame:
    """The documents that score below ``reject_from``, with all their columns."""
    name = "toxicity"
    while name in documents.columns:
        name += "_"
    return score(documents, lexicon, text_column, name).where(F.col(name) < reject_from).drop(name)
