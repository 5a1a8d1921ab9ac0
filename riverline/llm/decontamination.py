"""Benchmark passages inside training documents, found through suffix arrays.

Every block of documents becomes a shard with its own suffix array: the places
of its words, sorted by the words that follow.  Each benchmark window is looked
up by binary search in every shard; hits that continue one another join up to
the longest verbatim matches.  The benchmark travels to the tasks in parts of
bounded size, so that neither side must fit into memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverline.llm.text_arrays import ALNUM, Words, add_columns, saved

MATCH = T.StructType(
    [T.StructField("doc_word", T.LongType()), T.StructField("words", T.LongType()), T.StructField("item_id", T.StringType()), T.StructField("item_word", T.LongType())]
)


def spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of the ranges low:high, and the range each is from."""
    n = np.maximum(high - low, 0)
    of = np.repeat(np.arange(len(n)), n)
    return np.arange(len(of)) - (np.cumsum(n) - n)[of] + low[of], of


class Windows:
    """The windows of some benchmark items: ``size`` words in a row, or all of a shorter item."""

    def __init__(self, ids: list[str], texts: list[str | None], size: int):
        words = Words(pa.array(texts, pa.string()), ALNUM)
        self.ids, self.size = np.array(ids, object), size
        self.vocabulary, codes = np.unique(words.hashes(), return_inverse=True)
        codes = np.append(codes + 1, np.zeros(size, np.int64))
        length = np.minimum(words.count, size)
        self.place, self.item = spread(np.zeros(len(ids), np.int64), np.where(length, words.count - length + 1, 0))
        self.length = length[self.item]
        column = np.arange(size)[None, :]
        runs = codes[(words.first[:-1][self.item] + self.place)[:, None] + column]
        past = column >= self.length[:, None]
        self.low, self.high = sortable(np.where(past, 0, runs)), sortable(np.where(past, 0xFFFFFFFF, runs))
        self.shortest = int(self.length.min(initial=size))

    def matches(self, words: Words) -> tuple[np.ndarray, ...]:
        """Text, first word, number of words, item and first word in the item of each longest match."""
        empty = (np.zeros(0, np.int64),) * 5
        if not len(self.vocabulary) or not len(words.start):
            return empty
        h = words.hashes()
        code = np.minimum(np.searchsorted(self.vocabulary, h), len(self.vocabulary) - 1)
        code = np.where(self.vocabulary[code] == h, code + 1, 0)
        # Words up to the next one that no item has, or to the text's end: shorter suffixes hold no window.
        stops = np.unique(np.concatenate([np.flatnonzero(code == 0), words.first[1:]]))
        room = stops[np.searchsorted(stops, np.arange(len(code)), side="right")] - np.arange(len(code)) if len(code) else code
        room = np.where(code == 0, 0, room)
        suffix = np.flatnonzero(room >= self.shortest)
        if not len(suffix):
            return empty
        column = np.arange(self.size)[None, :]
        follow = np.append(code, np.zeros(self.size, np.int64))[suffix[:, None] + column]
        keys = sortable(np.where(column < room[suffix][:, None], follow, 0))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        at, window = spread(np.searchsorted(keys, self.low, side="left"), np.searchsorted(keys, self.high, side="right"))
        start, item, place, length = suffix[order[at]], self.item[window], self.place[window], self.length[window]
        # Hits that follow one another in text and item are parts of one match.
        by = np.lexsort((start, start - place, item))
        start, item, place, length = start[by], item[by], place[by], length[by]
        text = np.searchsorted(words.first, start, side="right") - 1
        new = np.ones(len(start), bool)
        new[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1) | (place[1:] != place[:-1] + 1)
        head = np.flatnonzero(new)
        last = np.append(head[1:], len(new)) - 1 if len(head) else head
        return text[head], start[head] - words.first[text[head]], start[last] + length[last] - start[head], item[head], place[head]


def sortable(codes: np.ndarray) -> np.ndarray:
    """Rows of codes as byte strings that sort as the rows do."""
    return np.ascontiguousarray(codes.astype(">u4")).view(f"S{4 * codes.shape[1]}").ravel()


def parts(benchmark: DataFrame, size: int, part_bytes: int) -> Iterator[Windows]:
    """The benchmark in parts of about ``part_bytes`` of text; the driver holds one at a time."""
    ids, texts, held = [], [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").where("text is not null").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1])
        if held >= part_bytes:
            yield Windows(ids, texts, size)
            ids, texts, held = [], [], 0
    if ids:
        yield Windows(ids, texts, size)


def find_matches(docs: DataFrame, benchmark: DataFrame, keep: list[str], size: int = 13, part_bytes: int = 8 << 20, text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``n_words`` and ``matches``: every longest run
    of words that a text shares with a benchmark item and that holds one of the
    item's windows.  Words are compared by 64-bit hashes.

    A null text has no words.  Items without words are passed over; an item
    without id goes by the empty id.  An empty benchmark matches nothing."""
    fields = [T.StructField("n_words", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))]
    arrow = pa.list_(pa.struct([("doc_word", pa.int64()), ("words", pa.int64()), ("item_id", pa.string()), ("item_word", pa.int64())]))

    def scan(rows: DataFrame, carried: list[str], shared) -> DataFrame:
        def compute(texts: pa.Array) -> list:
            words, windows = Words(texts, ALNUM), shared.value
            row, start, n, item, place = windows.matches(words)
            by = np.lexsort((place, start, row))
            cuts = np.searchsorted(row[by], np.arange(len(texts) + 1)).astype(np.int32)
            found = pa.StructArray.from_arrays([pa.array(start[by]), pa.array(n[by]), pa.array(windows.ids[item[by]], pa.string()), pa.array(place[by])], fields=list(arrow.value_type))
            return [words.count, pa.ListArray.from_arrays(pa.array(cuts), found, type=arrow)]

        return add_columns(rows, carried, fields, compute, text)

    context = docs.sparkSession.sparkContext
    carried = keep if "." in text else list(dict.fromkeys([*keep, text]))
    out, earlier = None, "_matches_before"
    for windows in parts(benchmark, size, part_bytes):
        shared = context.broadcast(windows)
        if out is None:
            out = scan(docs, carried, shared)
        else:
            before = saved(out.drop("n_words").withColumnRenamed("matches", earlier))
            out = scan(before, before.columns, shared).withColumn("matches", F.concat(earlier, "matches")).drop(earlier)
    if out is None:
        out = scan(docs, carried, context.broadcast(Windows([], [], size)))
    return out.select(*keep, "n_words", "matches")


def contamination(found: DataFrame, least: float = 0.05) -> DataFrame:
    """``found`` with ``n_hit`` (words inside any match), ``item_ids`` (distinct,
    sorted) and ``contaminated``: a share of at least ``least`` of the words is hit."""
    begin = F.struct(F.lit(0).cast("long").alias("to"), F.lit(0).cast("long").alias("n"))

    def cover(sofar, match):
        to = match["doc_word"] + match["words"]
        new = F.greatest(F.lit(0), to - F.greatest(sofar["to"], match["doc_word"]))
        return F.struct(F.greatest(sofar["to"], to).alias("to"), (sofar["n"] + new).alias("n"))

    return (
        found.withColumn("n_hit", F.aggregate(F.array_sort("matches"), begin, cover)["n"])
        .withColumn("item_ids", F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"]))))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / least) >= F.col("n_words")))
    )
