"""Repeated runs of lines against a comparison of every window."""

from __future__ import annotations

import random

from wirelake.llm.line_dedup import without_repeated_lines

SCHEMA = "doc_id long, text string, id int, hash string"


def expected(rows: list[tuple], size: int, least_chars: int = 20) -> dict[int, str | None]:
    seen, out = set(), {}
    for i, text, *_ in sorted(rows):
        if text is None:
            out[i] = None
            continue
        lines = text.split("\n")
        full = [(k, " ".join(x.split())) for k, x in enumerate(lines) if x.strip()]
        gone: set[int] = set()
        for k in range(len(full) - size + 1):
            window = tuple(x for _, x in full[k : k + size])
            if window in seen:
                gone.update(range(full[k][0], full[k + size - 1][0] + 1))
            seen.add(window)
        for k, line in full:
            if len(line) >= least_chars and line in seen:
                gone.add(k)
            seen.add(line)
        out[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return out


def test_same_lines_as_every_window(spark):
    rng = random.Random(8)
    blocks = [[f"line {b} {k}" for k in range(rng.randrange(1, 7))] for b in range(12)]
    texts = []
    for d in range(120):
        lines = [x for _ in range(rng.randrange(6)) for x in rng.choice(blocks)]
        for _ in range(rng.randrange(3)):
            lines.insert(rng.randrange(len(lines) + 1), rng.choice(["", "  ", f"own {d}", "same\tline", "same line "]))
        texts.append("\n".join(lines))
    texts += ["again\n" * 200, "\n\n\n", "one line", "\n".join(f"long {k}" for k in range(20000))]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(len(texts), None, 1, "x")]
    for size in (1, 3):
        found = without_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3), size=size)
        assert found.columns == ["doc_id", "text", "id", "hash"]
        assert {r.doc_id: r.text for r in found.collect()} == expected(rows, size)


def test_single_long_lines_go_too(spark):
    rng = random.Random(4)
    lines = ["}", "Read more", "All rights reserved.", "Exactly 19 letters.", "  All rights   reserved.", *(f"Shared line of boilerplate {k}" for k in range(8)), "", "a", "b"]
    rows = [(i, "\n".join(rng.choice([*lines, f"own line number {i} {k}"]) for k in range(rng.randrange(1, 12))), 1, "x") for i in range(150)]
    found = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected(rows, 3)
    assert sum("All rights" in t for t in found.values()) == 1


def test_repeated_rows_and_null_ids(spark):
    text = "a\nb\nc\nd"
    rows = [(5, text, 1, "x"), (5, text, 2, "x"), (None, text + "\ne", 3, "x"), (None, None, 4, None)]
    found = without_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert {r.id: r.text for r in found.collect()} == {1: text, 2: text, 3: "e", 4: None}


def test_no_rows(spark):
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
