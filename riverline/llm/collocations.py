"""Phrases whose words occur together more often than apart, by language.

Counting every phrase of a corpus takes as much memory as the corpus.  A phrase
is therefore counted twice.  First, phrases are dealt by hash to parts, and each
part keeps a Misra-Gries summary with more counters than its mass divided by the
threshold: whatever is subtracted from a counter stays below the threshold, so
every frequent phrase keeps one.  Then the texts are read again and the survivors
are counted exactly, by their words."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverline.llm.text_arrays import LOWER, Words, blocks, chained, few_rows, mix, saved

BREAKS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\x0b\f\r"])
IS_WORD = ~(BREAKS | np.isin(np.arange(256), [ord(" "), ord("\t")]))
PENDING = 4_000_000  # phrases that a task holds before it adds them up and hands them on, an eighth with their words
PART_MASS = 32_000_000  # occurrences dealt to one part, about
FILTER_BITS = 27  # survivors are known by a bit each in 16 MB, whatever their number
UNKNOWN = "und"


class Summary:
    """Misra-Gries counters for weighted keys.  ``lost`` is the most that any count is short of."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray, lost: int = 0) -> None:
        """Add the counters of another summary, or plain counts."""
        self.keys, self.counts = added_up(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        self.lost += lost
        if len(self.keys) > self.capacity:
            least = int(np.partition(self.counts, len(self.counts) - self.capacity - 1)[len(self.counts) - self.capacity - 1])
            left = self.counts > least
            self.keys, self.counts = self.keys[left], self.counts[left] - least
            self.lost += least

    def possible(self, threshold: int) -> np.ndarray:
        """The keys that may have been met ``threshold`` times."""
        return self.keys[self.counts + self.lost >= threshold]


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and the sum of the counts of each."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else np.zeros(0, np.int64)


class Phrases:
    """All runs of up to ``longest`` words within the pieces of a block of texts."""

    def __init__(self, langs: pa.Array, texts: pa.Array, longest: int):
        self.words, self.longest = Words(texts, IS_WORD), longest
        self.langs = pc.fill_null(langs, UNKNOWN).dictionary_encode()
        names = [hashlib.blake2b(x.encode(), digest_size=8).digest() for x in self.langs.dictionary.to_pylist()]
        self.lang = self.langs.indices.to_numpy(zero_copy_only=False)
        salt = np.frombuffer(b"".join(names), np.uint64)
        text = self.words.text_of()
        piece = np.cumsum(BREAKS[self.words.data])[self.words.start] if len(text) else np.zeros(0, np.int64)
        h = self.words.hashes()
        self.first, self.size, self.keys = [], [], []
        for k in range(1, min(longest, len(h)) + 1):
            whole = np.flatnonzero((text[k - 1 :] == text[: len(h) - k + 1]) & (piece[k - 1 :] == piece[: len(h) - k + 1]))
            self.first.append(whole)
            self.size.append(np.full(len(whole), k))
            self.keys.append(mix(chained(h, k)[whole] + salt[self.lang[text[whole]]] + np.uint64(k)))
        self.text = text

    def joined(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First word, number of words and key of every phrase."""
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *self.first]), np.concatenate([none, *self.size]), np.concatenate([none.astype(np.uint64), *self.keys])

    def written(self, first: np.ndarray, size: np.ndarray) -> pa.Array:
        """The phrases that begin at ``first``, lower-cased, single spaces between words."""
        w = self.words
        length = w.end - w.start
        at = np.cumsum(length + 1) - length - 1
        line = np.full(int((length + 1).sum()), 32, np.uint8)
        line[np.arange(int(length.sum())) + np.repeat(np.arange(len(length)), length)] = LOWER[w.data[_runs(w.start, length)]]
        begin, long = at[first], at[first + size - 1] + length[first + size - 1] - at[first]
        cuts = np.concatenate([[0], np.cumsum(long)]).astype(np.int64)
        data = np.ascontiguousarray(line[_runs(begin, long)])
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(cuts), pa.py_buffer(data)).cast(pa.string())


def _runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places ``start[i] .. start[i] + length[i] - 1`` of every i, one after another."""
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - before, length)


def _rows(docs: DataFrame) -> DataFrame:
    few_rows(docs.sparkSession)
    return docs.select(docs["lang"].cast("string").alias("lang"), docs["text"].cast("string").alias("text"))


def frequent_filter(docs: DataFrame, threshold: int, longest: int) -> np.ndarray:
    """A bit for the leading bits of each key: set for every phrase met
    ``threshold`` times in its language, and for few others."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word takes two bytes at least with what parts it from the next.
    parts = 1 << max(0, min(FILTER_BITS - 3, int(np.ceil(np.log2(max(size * longest / 2 / PART_MASS, 1))))))

    def dealt(pending: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate(pending)
        pending.clear()
        keys.sort()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.diff(np.append(starts, len(keys))).astype(np.uint32)
        keys = keys[starts]
        cuts = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)) if parts > 1 else []
        for part, (k, n) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts), strict=True)):
            if len(k):
                made = [k[n == 1].tobytes(), k[n > 1].tobytes(), n[n > 1].tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([part]), *[pa.array([x], pa.binary()) for x in made]], ["part", "once", "often", "counts"])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n = [], 0
        for batch in batches:
            for block in blocks(batch, 1):
                pending.append(Phrases(block.column(0), block.column(1), longest).joined()[2])
                n += len(pending[-1])
                if n >= PENDING:
                    yield from dealt(pending)
                    n = 0
        if n:
            yield from dealt(pending)

    def summarise(key: tuple, table: pa.Table) -> pa.Table:
        blobs = [[np.frombuffer(x.as_buffer(), t) for x in table.column(c)] for c, t in (("once", np.uint64), ("often", np.uint64), ("counts", np.uint32))]
        mass = sum(len(x) for x in blobs[0]) + sum(int(x.sum(dtype=np.int64)) for x in blobs[2])
        summary, waiting, n = Summary(mass // threshold + 1), [], 0
        for once, often, counts in zip(*blobs, strict=True):
            waiting.append((np.concatenate([once, often]), np.concatenate([np.ones(len(once), np.int64), counts.astype(np.int64)])))
            n += len(waiting[-1][0])
            if n > max(len(summary.keys), PENDING // 4):
                summary.merge(*map(np.concatenate, zip(*waiting, strict=True)))
                waiting, n = [], 0
        if waiting:
            summary.merge(*map(np.concatenate, zip(*waiting, strict=True)))
        part, wide = key[0].as_py(), (1 << FILTER_BITS) // parts
        bits = np.zeros(wide, bool)
        bits[(summary.possible(threshold) >> np.uint64(64 - FILTER_BITS)).astype(np.int64) - part * wide] = True
        return pa.table({"part": [part], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    messages = _rows(docs).mapInArrow(deal, "part long, once binary, often binary, counts binary")
    found = np.zeros((parts, (1 << FILTER_BITS) // parts // 8), np.uint8)
    for r in messages.groupBy("part").applyInArrow(summarise, "part long, bits binary").toLocalIterator():
        found[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return found.ravel()


def count_frequent(docs: DataFrame, threshold: int = 10, longest: int = 3) -> DataFrame:
    """``lang``, ``size`` (words), ``phrase`` and ``n`` of every phrase of up to
    ``longest`` words met ``threshold`` times or more in its language, and a row
    of size 0 with the number of words of each language."""
    known = docs.sparkSession.sparkContext.broadcast(frequent_filter(docs, threshold, longest))

    def added(pending: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_tables(pending)
        pending.clear()
        key, n = rows["key"].to_numpy(), rows["n"].to_numpy()
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]]))
        total, rows = np.add.reduceat(n[order], starts), rows.select(["lang", "size", "phrase"])
        for i in range(0, len(starts), 20_000):
            one = rows.take(pa.array(order[starts[i : i + 20_000]]))
            yield one.append_column("n", pa.array(total[i : i + 20_000])).combine_chunks().to_batches()[0]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, pending, n = known.value, [], 0
        for batch in batches:
            for block in blocks(batch, 1):
                phrases = Phrases(block.column(0), block.column(1), longest)
                first, size, key = phrases.joined()
                place = (key >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                hit = np.flatnonzero((bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1)
                key, at, counts = np.unique(key[hit], return_index=True, return_counts=True)
                first, size = first[hit][at], size[hit][at]
                of = phrases.langs.dictionary
                words = np.bincount(phrases.lang[phrases.text], minlength=len(of))
                yield pa.RecordBatch.from_arrays([of, pa.array(np.zeros(len(of), np.int32)), pa.array([""] * len(of), pa.string()), pa.array(words)], ["lang", "size", "phrase", "n"])
                pending.append(pa.table({"key": key, "lang": of.take(pa.array(phrases.lang[phrases.text[first]])), "size": size.astype(np.int32), "phrase": phrases.written(first, size), "n": counts}))
                n += len(key)
                if n >= PENDING // 8:
                    yield from added(pending)
                    n = 0
        if n:
            yield from added(pending)

    rows = _rows(docs).mapInArrow(count, "lang string, size int, phrase string, n long")
    return rows.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= threshold) | (F.col("size") == 0))


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, threshold: int = 10, longest: int = 3, most: int = 2000, absorbed: int = 50) -> DataFrame:
    """The first ``most`` phrases of every language: ``lang``, ``rank``, ``phrase``,
    ``a`` (its occurrences), ``l`` and ``r`` (those of the two parts of its weakest
    cut), ``n`` (words of the language) and ``score``, floor(1000000 a a / (l r)).

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and
    these into words at spaces and tabs.  A phrase goes if one longer phrase around
    it has ``absorbed`` percent of its occurrences.  Ties go by ``a``, then by the
    bytes of the phrase.  Null texts are empty; a null ``lang`` is ``und``.  Repeated
    rows count each time.  No words, no rows."""
    counted = saved(count_frequent(docs, threshold, longest))
    exact = "decimal(16,0)"
    phrases = counted.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cut = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("left"), _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counted.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr(f"(1000000 * cast(a as {exact}) * cast(a as {exact})) div (cast(l as {exact}) * cast(r as {exact}))")
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = [(k, s) for s in range(2, longest) for k in range(1, longest - s + 2)]
    around = phrases.where("size > 2").select("lang", F.col("a").alias("outer"), "size", F.explode(F.array(*[
        F.struct(F.lit(s).alias("of"), F.lit(k + s - 1).alias("last"), _part(F.col("words"), k, s).alias("phrase")) for k, s in inner
    ])).alias("x")) if inner else None
    if around is not None:
        widest = around.where("x.of < size and x.last <= size").groupBy("lang", F.col("x.phrase").alias("phrase")).agg(F.max("outer").alias("outer"))
        weakest = weakest.join(widest, ["lang", "phrase"], "left").where(F.expr(f"outer is null or 100 * outer < {absorbed} * a"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    total = counted.where("size = 0").select("lang", F.col("n").alias("words"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")
