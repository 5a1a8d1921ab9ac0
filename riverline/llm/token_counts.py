"""Token counts of texts by a finite transducer compiled from a BPE vocabulary.

Byte-pair encoding of a word can be followed from left to right: the last token
of every prefix is settled by the few characters before it and by which tokens
may stand side by side.  States hold just that; every transition is marked with
the change of the number of tokens.  States are compiled when a text first
needs them and kept for the life of the worker process.

Every word starts in the same state.  Long texts are therefore cut at spaces,
where the state map of each chunk is constant, and the chunks' counts add up."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riverline.llm.text_arrays import add_columns, text_bytes

END = 256  # added to the byte that ends a word
MEMO_WORDS, MEMO_CHARS = 400_000, 48
CHUNK_CHARS = 1 << 20
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _other_numbers() -> str:
    """Number signs that are no decimal digits, as ranges of a character class."""
    ranges, start = "", None
    for c in range(sys.maxunicode + 2):
        number = c <= sys.maxunicode and unicodedata.category(chr(c)) in ("No", "Nl")
        if number and start is None:
            start = c
        elif not number and start is not None:
            ranges += f"{chr(start)}-{chr(c - 1)}"
            start = None
    return ranges


NUMBERS = _other_numbers()
# Pieces that are encoded on their own: contractions, runs of letters, single digits, runs of other signs.
PIECES = re.compile(rf"[^\W\d_{NUMBERS}]+|'s|'t|'re|'ve|'m|'ll|'d|[\d{NUMBERS}]|(?:[^\w{SPACE}]|_)+")
WORDS = re.compile(rf"[^{SPACE}]+")
CONTROLS = re.compile("[\x1c-\x1f]")  # str.split() takes these for spaces


class State(dict):
    """A state by what decides its future: the longest end of the word so far
    that a token could go on from, with the last token and the relative token
    count at each place in it.  As a dictionary it maps a byte to the next
    state and the change of the count."""

    __slots__ = ("tail", "last", "counts", "owner")

    def __missing__(self, byte: int) -> tuple[State, int]:
        self[byte] = step = self.owner.step(self, byte)
        return step


class Transducer:
    """Counts of a vocabulary file in the JSON format of the ``tokenizers`` library:
    lower-cased, byte-level BPE with a marked word end."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, letters = spec["model"], byte_letters()
        mark = model["end_of_word_suffix"]

        def symbols(token: str) -> str:
            ends = token.endswith(mark)
            codes = [letters[c] for c in (token.removesuffix(mark) if ends else token)]
            return "".join(map(chr, codes[:-1])) + chr(codes[-1] + END * ends)

        self.vocabulary = {symbols(t) for t in model["vocab"]}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(symbols(a), symbols(b)): i for i, (a, b) in enumerate(merges)}
        self.begins = {t[:i] for t in self.vocabulary for i in range(1, len(t))}
        self.longest = max(map(len, self.vocabulary))
        self.special = [t["content"] for t in spec["added_tokens"]]
        self._reset()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("states", "start", "fits", "memo", "pieces", "marks")}

    def __setstate__(self, kept: dict) -> None:
        self.__dict__ |= kept
        self._reset()

    def _reset(self) -> None:
        self.states: dict[tuple, State] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.start = self.state("", ("",), (0,))
        self.pieces = Memo(self.piece)
        self.memo = Memo(lambda word: sum(map(self.pieces.__getitem__, PIECES.findall(word))))
        self.marks = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

    def state(self, tail: str, last: tuple, counts: tuple) -> State:
        key = (tail, last, counts)
        found = self.states.get(key)
        if found is None:
            found = self.states[key] = State()
            found.tail, found.last, found.counts, found.owner = tail, last, counts, self
        return found

    def merged(self, word: str) -> list[str]:
        """The tokens of a short string, by merging the best pair again and again."""
        parts = list(word)
        while len(parts) > 1:
            rank, at = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.rank):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def side_by_side(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart when they meet."""
        fits = self.fits.get((left, right))
        if fits is None:
            fits = self.fits[left, right] = self.merged(left + right) == [left, right]
        return fits

    def step(self, state: State, byte: int) -> tuple[State, int]:
        tail, last, counts = state.tail + chr(byte), state.last, state.counts
        for i in range(len(tail)):
            token = tail[i:]
            if token in self.vocabulary and (not last[i] and self.merged(token) == [token] or last[i] and self.side_by_side(last[i], token)):
                break
        else:
            raise ValueError("no token ends here; the vocabulary lacks a byte")
        change = counts[i] + 1 - counts[-1]
        last, counts = (*last, token), (*counts, counts[i] + 1)
        keep = next((i for i in range(len(tail)) if tail[i:] in self.begins), len(tail))
        return self.state(tail[keep:], last[keep:], tuple(c - counts[-1] for c in counts[keep:])), change

    def piece(self, piece: str) -> int:
        """The number of tokens of one piece."""
        state, n = self.start, 0
        *front, final = piece.encode()
        for byte in front:
            state, change = state[byte]
            n += change
        return n + state[final + END][1]

    def count(self, text: str) -> int:
        """The number of tokens of a text; special tokens written in it count as one each."""
        marks = self.marks.findall(text) if "<" in text else []
        total = len(marks)
        for part in self.marks.split(text) if marks else [text]:
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")  # a capital sigma has one lower case here
            for chunk in chunks(part.lower()):
                total += sum(map(self.memo.__getitem__, WORDS.findall(chunk) if CONTROLS.search(chunk) else chunk.split()))
        return total


class Memo(dict):
    """Counts of the strings met so far, emptied when full."""

    def __init__(self, count: Callable[[str], int]):
        super().__init__()
        self.count = count

    def __missing__(self, text: str) -> int:
        n = self.count(text)
        if len(text) <= MEMO_CHARS:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[text] = n
        return n


def chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """The text in pieces that end at a space."""
    at = 0
    while len(text) - at > size:
        to = text.find(" ", at + size)
        if to < 0:
            break
        yield text[at:to]
        at = to
    yield text[at:]


def count_tokens(docs: DataFrame, vocabulary: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with ``n_bytes`` (UTF-8) and ``n_tokens``
    of its whole text, without begin and end tokens.  ``vocabulary`` is the path
    of the vocabulary file on the driver.  A null text is empty and has none."""
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(Transducer(f.read()))

    def compute(texts: pa.Array) -> list:
        count = shared.value.count
        sizes = np.diff(text_bytes(texts)[1])
        return [sizes, pa.array([count(t) if t else 0 for t in texts.to_pylist()], pa.int64())]

    return add_columns(docs, keep, [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())], compute)
