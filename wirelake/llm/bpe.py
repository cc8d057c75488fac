"""Shared pieces of the byte-pair-encoding operators: the tokenizer file's
tables, a vectorised map from symbol pairs, and memory for texts' chunks."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

NONE = np.int32(2**31 - 1)
#: Chunks remembered per worker before it starts over (about 150 MB).
MEMORY = 800_000

#: The split patterns of the two supported kinds of tokenizer file, with the
#: white space that Unicode defines.
BYTE_LEVEL = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
WORD_LEVEL = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+""")


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The tokenizer file's text; ``folder`` defaults to ``TOKENIZER_DIR``.

    Read where the job starts and sent along with it, so that workers need no
    copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class PairMap:
    """Whole numbers for pairs of small whole numbers, looked up in arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, value: np.ndarray) -> None:
        self.bits = np.uint64(64 - max(4, int(len(left) * 4).bit_length()))
        size = 1 << (64 - int(self.bits))
        self.keys = np.full(size + 64, -1, np.int64)
        self.values = np.full(size + 64, NONE, np.int32)
        key = (left.astype(np.int64) << 32) | right.astype(np.int64)
        slot, todo = self._slot(key), np.arange(len(key))
        while len(todo):
            at = slot[todo]
            free = self.keys[at] == -1
            _, first = np.unique(np.where(free, at, -1 - np.arange(len(at))), return_index=True)
            first = first[free[first]]
            self.keys[at[first]] = key[todo[first]]
            self.values[at[first]] = value[todo[first]]
            todo = np.delete(todo, first)
            slot[todo] += 1
        self.reach = int((slot - self._slot(key)).max(initial=0)) + 1

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pair's number, or ``NONE``."""
        key = (left.astype(np.int64) << 32) | right.astype(np.int64)
        slot = self._slot(key)
        found = self.keys[slot]
        out = np.where(found == key, self.values[slot], NONE)
        todo = np.flatnonzero((found != key) & (found != -1))
        for step in range(1, self.reach):
            if not len(todo):
                break
            at = slot[todo] + step
            found = self.keys[at]
            hit = found == key[todo]
            out[todo[hit]] = self.values[at[hit]]
            todo = todo[~hit & (found != -1)]
        return out


class Merges:
    """Vocabulary and merges of a BPE tokenizer file.

    Base symbols are bytes; where the file marks word ends, a word's last byte
    is the symbol 256 higher.
    """

    def __init__(self, text: str) -> None:
        file = json.loads(text)
        model = file["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in file["added_tokens"]}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([self.vocabulary[a] for a, _ in pairs], np.int32)
        self.right = np.array([self.vocabulary[b] for _, b in pairs], np.int32)
        self.made = np.array([self.vocabulary[a + b] for a, b in pairs], np.int32)
        self.ranks = PairMap(self.left, self.right, np.arange(len(pairs)))
        letters = byte_letters()
        self.base = np.array([self.vocabulary[c] for c in letters] + [self.vocabulary[c + self.suffix] for c in letters], np.int32)

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Base symbols of all words, as bytes plus 256 at word ends, and each
        word's offsets."""
        parts = [w.encode() for w in words]
        at = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))
        data = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
        if self.suffix:
            data[at[1:] - 1] += 256
        return data, at


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself if it is printable, else the next free one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def token_names(text: str) -> list[str]:
    """Each token's string in the tokenizer file, by id."""
    file = json.loads(text)
    names = {t: name for name, t in file["model"]["vocab"].items()} | {t["id"]: t["content"] for t in file["added_tokens"]}
    return [names.get(t, "") for t in range(max(names) + 1)]


@lru_cache(maxsize=2)
def merges(text: str) -> Merges:
    return Merges(text)


def split_specials(text: str, specials: dict[str, int]) -> list[tuple[str, int | None]]:
    """Parts of the text, each with the special token that follows it."""
    if "<" not in text or not any(s in text for s in specials):
        return [(text, None)]
    parts = regex.split("(" + "|".join(regex.escape(s) for s in sorted(specials, key=len, reverse=True)) + ")", text)
    return [(p, specials.get(s)) for p, s in zip(parts[::2], [*parts[1::2], None])]


class WordIds:
    """Ids of texts under a tokenizer that drops white space.

    Such a tokenizer treats each stretch between white space by itself, so its
    ids are worked out once and remembered.  ``encode`` turns new stretches
    into little-endian 32-bit ids.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], specials: dict[str, int], memory: int = MEMORY) -> None:
        self.encode, self.memory = encode, memory
        self.specials = {s: t.to_bytes(4, "little") for s, t in specials.items()}
        self.known = dict(self.specials)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and each text's offsets."""
        texts = pc.fill_null(texts, "")
        for special in self.specials:  # the blanks around it are dropped again
            texts = pc.replace_substring(texts, special, f" {special} ")
        lists = pc.ascii_split_whitespace(texts)
        found = lists.flatten().dictionary_encode()
        stretches, number = found.dictionary.to_pylist(), found.indices.to_numpy()
        if len(self.known) > self.memory:
            self.known = dict(self.specials)
        new = [s for s in stretches if s not in self.known]
        self.known.update(zip(new, self.encode(new)))
        parts = [self.known[s] for s in stretches]
        ids = np.frombuffer(b"".join(parts), "<u4")
        sizes = np.array([len(p) for p in parts], np.int64) // 4
        starts = np.cumsum(sizes) - sizes
        at = np.concatenate(([0], np.cumsum(sizes[number])))
        place = np.arange(at[-1]) + np.repeat(starts[number] - at[:-1], sizes[number])
        return ids[place], at[lists.offsets.to_numpy() - lists.offsets[0].as_py()]


def encode_stretches(stretches: list[str], encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> list[bytes]:
    """Ids of stretches without white space, as little-endian bytes.

    ``encode_words`` gives the tokens of pre-split words end to end, with each
    word's offsets.
    """
    words = [WORD_LEVEL.findall(s) for s in normal_form("\n".join(stretches)).split("\n")] if stretches else []
    tokens, at = encode_words([w for ws in words for w in ws])
    at = at[np.concatenate(([0], np.cumsum([len(ws) for ws in words], dtype=np.int64)))] * 4
    data = tokens.astype("<u4").tobytes()
    return [data[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def normal_form(text: str) -> str:
    """Canonical composition, then each character's lower case by itself."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
