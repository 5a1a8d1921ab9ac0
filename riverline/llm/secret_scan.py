"""Secrets in texts: fixed patterns, and a conditional random field for the rest.

The field tags tokens as begin, inside or outside of a secret.  Its features
are a token's shape, the words round it and the kind of file; the patterns'
finds in a sample of documents are its training labels.  Only tokens that could
be part of a secret take part in the chain, all others are outside, so that
decoding works on short stretches however long the text is."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riverline.llm.text_arrays import Words, about, add_columns, blocks

KINDS = ["assign", "access", "hex", "model"]
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)


def _chars(text: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(text.encode())] = True
    return table


DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
DIGIT, LOWER, UPPER = _chars(DIGITS), _chars(LETTERS), _chars(LETTERS.upper())
HEX, UPPER_DIGIT = _chars(DIGITS + "abcdef"), _chars(LETTERS.upper() + DIGITS)
TOKEN = _chars(DIGITS + LETTERS + LETTERS.upper() + "+/_-")
BEFORE_SIGN = _chars("dtnyDTNY\"' ")
CODE = _chars("{}();=<>")

FEATURES = 1 << 12
OUTSIDE, BEGIN, INSIDE = 0, 1, 2


@dataclass
class ChainModel:
    """Weights of features by tag, and of tag pairs."""

    weights: np.ndarray
    moves: np.ndarray


def pattern_spans(texts: Words) -> np.ndarray:
    """Rows of (start, kind, end) in bytes of the block, for the fixed patterns."""
    data, found = texts.data, []
    if not len(data):
        return np.zeros((0, 3), np.int64)
    signs = np.flatnonzero((data == ord(":")) | (data == ord("=")))
    signs = signs[BEFORE_SIGN[data[np.maximum(signs - 1, 0)]]]
    for row in np.unique(np.searchsorted(texts.offsets, signs, side="right") - 1):
        low, high = texts.offsets[row : row + 2]
        found += [(low + m.start(), 0, low + m.end()) for m in ASSIGN.finditer(data[low:high].tobytes()) if len(m[2]) >= 6]
    start, end = runs(texts, UPPER_DIGIT)
    for i in np.flatnonzero(end - start >= 20):
        at = data[start[i] : end[i]].tobytes().find(b"AKIA")
        if at >= 0 and end[i] - start[i] - at >= 20:
            found.append((start[i] + at, 1, end[i]))
    start, end = runs(texts, HEX)
    long = end - start >= 24
    found += [(a, 2, b) for a, b in zip(start[long], end[long], strict=True)]
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def runs(texts: Words, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest runs of some characters, not across texts."""
    inside = chars[texts.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[0], edge[-1] = inside[0], inside[-1]
    edge[1:-1] = inside[1:] != inside[:-1]
    cuts = texts.offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(inside))])
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    return tuple(np.sort(np.concatenate([np.flatnonzero(edge), cuts, cuts])).reshape(-1, 2).T)


def candidates(texts: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens that could be part of a secret (start, end, features), and which
    of them continue the stretch of the one before.  Such a token has 8
    characters and a digit, or 20 characters and both cases."""
    data = texts.data
    none = np.zeros(0, np.int64)
    if not len(data):
        return none, none, np.zeros((0, 12), np.int64), np.zeros(0, bool)
    start, end = runs(texts, TOKEN)
    index = np.flatnonzero(end - start >= 8)

    def share(chars: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(chars[data], dtype=np.int32)])
        return total[high] - total[low]

    digits, uppers = share(DIGIT, start[index], end[index]), share(UPPER, start[index], end[index])
    lowers = share(LOWER, start[index], end[index])
    fit = (digits > 0) | ((end - start)[index] >= 20) & (uppers > 1) & (lowers > 1)
    index, digits, uppers, lowers = index[fit], digits[fit], uppers[fit], lowers[fit]
    if not len(index):
        return none, none, np.zeros((0, 12), np.int64), np.zeros(0, bool)
    low, high = start[index], end[index]
    size = high - low
    row = np.searchsorted(texts.offsets, low, side="right") - 1
    words = texts.hashes()
    word = np.searchsorted(texts.start, low, side="right") - 1  # the white-space word that holds the token
    first, last = texts.first[row], texts.first[row + 1] - 1
    around = [np.where((word + k >= first) & (word + k <= last), words[np.clip(word + k, 0, len(words) - 1)], 0).astype(np.uint64) for k in (-2, -1, 1)]
    before = np.where(low > texts.offsets[row], data[np.maximum(low - 1, 0)], 0)
    hexes = share(HEX, low, high) == size
    code = share(CODE, texts.offsets[row], texts.offsets[row + 1]) * 200 // np.maximum(np.diff(texts.offsets)[row], 1)
    kinds = (digits > 0) + 2 * (lowers > 0) + 4 * (uppers > 0) + 8 * (digits + lowers + uppers < size)
    raw = [
        np.zeros(len(low)), np.minimum(size // 4, 16), kinds, kinds * 32 + np.minimum(size // 4, 16), hexes, 10 * digits // size, (word == first) + 2 * (word == last),
        around[0] % np.uint64(1021), around[1] % np.uint64(1021), around[2] % np.uint64(1021), before, np.minimum(code, 7),
    ]
    features = np.stack([(np.asarray(x).astype(np.uint64) * np.uint64(0x9E3779B1) + np.uint64(i * 7919)) % np.uint64(FEATURES) for i, x in enumerate(raw)], 1).astype(np.int64)
    joined = np.zeros(len(low), bool)
    joined[1:] = (index[1:] == index[:-1] + 1) & (row[1:] == row[:-1]) & (low[1:] - high[:-1] <= 2)
    return low, high, features, joined


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _stretches(joined: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each step along the stretches, the places there and those before them."""
    head = np.flatnonzero(~joined)
    size = np.diff(np.append(head, len(joined)))
    order = np.argsort(-size, kind="stable")
    head, size = head[order], size[order]
    return [(now := head[: np.searchsorted(-size, -t, side="left")] + t, now - 1) for t in range(int(size.max(initial=0)))]


def train(docs: DataFrame, max_rows: int = 20_000, rounds: int = 120, seed: int = 7) -> ChainModel:
    """Fit the chain to the patterns' finds in about ``max_rows`` documents,
    chosen by ``doc_id``.  Some features are left out at random in each round,
    so that no single one, such as the patterns' own keywords, decides alone.
    Without any find the model tags everything as outside."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, 0):
                texts = Words(part.column(0))
                low, high, features, joined = candidates(texts)
                spans = pattern_spans(texts)
                tags = np.zeros(len(low), np.int64)
                for a, _, b in spans:
                    i, j = np.searchsorted(high, a, side="right"), np.searchsorted(low, b, side="left")
                    tags[i:j] = INSIDE
                    tags[i : min(i + 1, j)] = BEGIN
                yield pa.RecordBatch.from_arrays([pa.array(features.tolist(), pa.list_(pa.int64())), pa.array(joined), pa.array(tags)], ["features", "joined", "tag"])

    rows = about(docs.select("doc_id", "text"), "doc_id", max_rows).select("text").mapInArrow(gather, "features array<long>, joined boolean, tag long").collect()
    model = ChainModel(np.zeros((FEATURES, 3)), np.zeros((3, 3)))
    model.weights[:, OUTSIDE] = 0.1
    model.moves[OUTSIDE, INSIDE] = -1e4
    if not any(r["tag"] for r in rows):
        return model
    features, tags = np.array([r["features"] for r in rows]), np.array([r["tag"] for r in rows])
    steps = _stretches(np.array([r["joined"] for r in rows]))
    rng, n = np.random.default_rng(seed), len(tags)
    sums = [np.zeros_like(model.weights), np.zeros_like(model.moves)]
    allowed = model.moves > -1e3
    for _ in range(rounds):
        kept = rng.random(features.shape) > 0.3
        scores = (model.weights[features] * kept[:, :, None]).sum(1)
        scores[~_continues(steps, n), INSIDE] = -1e4
        ahead, back, pairs = scores.copy(), np.zeros_like(scores), np.zeros((3, 3))
        for now, before in steps[1:]:
            ahead[now] += _log_sum(ahead[before][:, :, None] + model.moves, 1)
        for now, before in reversed(steps[1:]):
            back[before] = _log_sum(model.moves + (scores[now] + back[now])[:, None, :], 2)
        total = _log_sum(ahead + back, 1)
        wrong = np.exp(ahead + back - total[:, None])
        wrong[np.arange(n), tags] -= 1
        for now, before in steps[1:]:
            both = ahead[before][:, :, None] + model.moves + (scores[now] + back[now])[:, None, :] - total[now][:, None, None]
            pairs += np.exp(both).sum(0)
            np.subtract.at(pairs, (tags[before], tags[now]), 1)
        slope = np.stack([np.bincount(features.ravel(), (wrong[:, k][:, None] * kept).ravel(), FEATURES) for k in range(3)], 1)
        for what, g, seen in ((model.weights, slope / n + 1e-5 * model.weights, sums[0]), (model.moves, np.where(allowed, pairs / n, 0), sums[1])):
            seen += g * g
            what -= 0.3 * g / (np.sqrt(seen) + 1e-8)
    return model


def _continues(steps: list, n: int) -> np.ndarray:
    out = np.zeros(n, bool)
    for now, _ in steps[1:]:
        out[now] = True
    return out


def decode(model: ChainModel, features: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """The best tags of all stretches (Viterbi); an inside needs a begin before it."""
    steps, n = _stretches(joined), len(joined)
    value = model.weights[features].sum(1)
    value[~_continues(steps, n), INSIDE] = -1e4
    source = np.zeros((n, 3), np.int8)
    for now, before in steps[1:]:
        ways = value[before][:, :, None] + model.moves
        source[now] = ways.argmax(1)
        value[now] += ways.max(1)
    tags = value.argmax(1)
    for now, before in reversed(steps[1:]):
        tags[before] = source[now, tags[now]]
    return tags


def find(texts: Words, model: ChainModel) -> np.ndarray:
    """Rows of (start, kind, end) in bytes of the block: the patterns' spans, and the model's where they overlap none of those."""
    fixed = pattern_spans(texts)
    low, high, features, joined = candidates(texts)
    if not len(low):
        return fixed
    tags = decode(model, features, joined)
    head = np.flatnonzero(tags == BEGIN)
    extra = []
    for i in head:
        j = i
        while j + 1 < len(tags) and tags[j + 1] == INSIDE and joined[j + 1]:
            j += 1
        extra.append((low[i], 3, high[j]))
    extra = np.array(extra, np.int64).reshape(-1, 3)
    if len(fixed) and len(extra):
        order = np.argsort(fixed[:, 0], kind="stable")
        reach = np.concatenate([[-1], np.maximum.accumulate(fixed[order, 2])])
        extra = extra[reach[np.searchsorted(fixed[order, 0], extra[:, 2], side="left")] <= extra[:, 0]]
    both = np.concatenate([fixed, extra])
    return both[np.lexsort((both[:, 1], both[:, 0]))]


def scan(docs: DataFrame, model: ChainModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``secrets``: kind, start and end (characters,
    end exclusive) of each, by start, and ``redacted``: the text with every
    secret replaced by ``[secret]``, null where it has none.  A null text is empty."""
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def compute(texts: pa.Array) -> list:
        words = Words(texts)
        spans = find(words, model)
        row = np.searchsorted(words.offsets, spans[:, 0], side="right") - 1
        chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        zero = chars[words.offsets[row]]
        cuts = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        kinds = np.array(KINDS, object)[spans[:, 1]]
        found = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(chars[spans[:, 0]] - zero), pa.array(chars[spans[:, 2]] - zero)], fields=list(arrow.value_type))
        clean: list[str | None] = [None] * len(texts)
        for i in np.flatnonzero(np.diff(cuts)):
            at, pieces = words.offsets[i], []
            for a, _, b in spans[cuts[i] : cuts[i + 1]]:
                if b > at:
                    pieces += [words.data[at : max(a, at)].tobytes()] + [b"[secret]"] * int(a >= at)
                    at = b
            clean[i] = b"".join([*pieces, words.data[at : words.offsets[i + 1]].tobytes()]).decode()
        return [pa.ListArray.from_arrays(pa.array(cuts), found, type=arrow), pa.array(clean, pa.string())]

    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    return add_columns(docs, keep, [T.StructField("secrets", T.ArrayType(span)), T.StructField("redacted", T.StringType())], compute, text)
