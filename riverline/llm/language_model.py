"""Scoring texts with a language model of their own corpus.

The model is a trie of all n-grams of the training texts, of one to three words,
with their exact counts.  It grows with the corpus and is never in one place: a
node is named by the hash of its path, and each task owns the nodes of one hash
range.  A whole path is hashed, not just its context, as the n-grams after a
common word would fill a single task.

A block of texts asks the owners for the counts of its distinct n-grams and
tells them how many of each it adds.  The answers meet the block's texts again,
where the probabilities are made of them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverline.llm.ngram_trie import SortedKeys
from riverline.llm.text_arrays import Words, blocks, chained, few_rows

ORDER = 3
PRIOR = 20.0  # weight of the shorter context, in observations
TEXT_BYTES = 8 << 20  # of a block: the larger, the fewer n-grams are asked for twice
SHARD_BYTES = 24_000_000  # of text for each hash range: some 4,000,000 n-grams of a length
END = np.uint64(0x5851F42D4C957F2D)  # stands after the last word of each text
# Bits of a node's name: all but one for words, fewer for longer n-grams, as most of what is sent are these.
BITS = (63, 50, 50)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: the upper bytes are mostly zero."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


class Grams:
    """The n-grams of a block of texts, each of which has an end after its words."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        self.size = words.count + 1
        first = np.cumsum(self.size) - self.size
        self.text = np.repeat(np.arange(len(self.size)), self.size)
        self.room = np.arange(len(self.text)) - first[self.text]  # words before this one in its text
        self.hashes = np.full(len(self.text), END)
        self.hashes[self.room < words.count[self.text]] = words.hashes()

    def ending(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """The places where an n-gram ends, and the n-grams' names."""
        last = np.flatnonzero(self.room >= order - 1)
        return last, chained(self.hashes, order)[last - (order - 1)] >> np.uint64(64 - BITS[order - 1])


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Blocks of about ``TEXT_BYTES``, from batches of any size."""
    parts, size = [], 0
    for batch in batches:
        for part in blocks(batch, 2):
            parts.append(part)
            size += part.column(2).nbytes
            if size >= TEXT_BYTES:
                yield pa.Table.from_batches(parts)
                parts, size = [], 0
    if parts:
        yield pa.Table.from_batches(parts)


def score(docs: DataFrame, train: Column) -> DataFrame:
    """``doc_id``, ``trained`` and the scores of every row, learned from the rows where ``train`` holds.

    ``n_tokens`` counts the words and one end, ``n_known`` those that the
    training texts have; ``train_tokens`` is the size of the training texts.
    ``base_score`` is the log10 probability under word frequencies alone,
    ``score`` under the model: observed counts plus ``PRIOR`` times the
    probability after the next shorter context.  A null text is empty and has
    an end only."""
    few_rows(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce(train, F.lit(False)).alias("trained"), docs["text"].cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-size // SHARD_BYTES) or 1  # of each length

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts of a block, and its n-grams with their training counts for each shard."""
        task = TaskContext.get().partitionId()
        for number, block in enumerate(_joined(batches)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(block.combine_chunks())
            name = f"{task}-{number}"
            yield message((task + number) % (ORDER * shards), name, sink.getvalue().to_pybytes(), None, None)
            grams, learned = Grams(block["text"]), block["trained"].to_numpy().astype(np.uint64)
            for order in range(1, ORDER + 1):
                last, key = grams.ending(order)
                both = np.sort(key << np.uint64(1) | learned[grams.text[last]])
                key = both >> np.uint64(1)
                edge = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
                key, n = key[edge], np.add.reduceat(both & np.uint64(1), edge) if len(edge) else edge
                cuts = np.searchsorted(key, [np.uint64((s << BITS[order - 1]) // shards) for s in range(1, shards)])
                for s, (k, c) in enumerate(zip(np.split(key, cuts), np.split(n, cuts), strict=True)):
                    # Every owner of words is asked, as each adds its part to the size of the training texts.
                    if len(k) or order == 1:
                        yield message((order - 1) * shards + s, name, None, _pack(np.diff(k, prepend=np.uint64(0))), _pack(c))

    def message(shard: int, block: str, own: bytes | None, keys: bytes | None, counts: bytes | None) -> pa.RecordBatch:
        columns = [pa.array([shard], pa.int64()), pa.array([block]), *(pa.array([x], pa.binary()) for x in (own, keys, counts))]
        return pa.RecordBatch.from_arrays(columns, ["shard", "block", "own", "keys", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        """The trie's nodes of one hash range, looked up for every block that asked."""
        asked = table.filter(pa.compute.is_valid(table["keys"]))
        keys = [np.cumsum(_unpack(x.as_py()), dtype=np.uint64) for x in asked["keys"]]
        counts = [_unpack(x.as_py()) for x in asked["counts"]]
        key = np.concatenate([k[c > 0] for k, c in zip(keys, counts, strict=True)] or [np.zeros(0, np.uint64)])
        n = np.concatenate([c[c > 0] for c in counts] or [np.zeros(0, np.uint64)])
        order = np.argsort(key)
        key, n = key[order], n[order]
        edge = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        total = np.append(np.add.reduceat(n, edge) if len(edge) else n, np.uint64(0))
        nodes = SortedKeys(key[edge])
        found = [_pack(total[nodes.find(k)]) for k in keys]
        own = table.filter(pa.compute.is_valid(table["own"]))
        return pa.table({
            "block": pa.array([*own["block"].to_pylist(), *asked["block"].to_pylist()], pa.string()),
            "shard": pa.array([*own["shard"].to_pylist(), *asked["shard"].to_pylist()], pa.int64()),
            "own": pa.array([*own["own"].to_pylist(), *[None] * len(found)], pa.binary()),
            "counts": pa.array([*[None] * len(own), *found], pa.binary()),
            "tokens": pa.array([0] * len(own) + [int(total.sum())] * len(found), pa.int64()),
            "nodes": pa.array([0] * len(own) + [len(edge)] * len(found), pa.int64()),
        })

    def rate(table: pa.Table) -> pa.Table:
        """The scores of a block's texts, from the counts of its n-grams."""
        own = pa.ipc.open_stream(next(x for x in table["own"].to_pylist() if x is not None)).read_all()
        answers = sorted((r for r in table.drop_columns(["own"]).to_pylist() if r["counts"] is not None), key=lambda r: r["shard"])
        words = [r for r in answers if r["shard"] < shards]
        tokens, distinct = sum(r["tokens"] for r in words), sum(r["nodes"] for r in words)
        grams = Grams(own["text"])
        for order in range(1, ORDER + 1):
            last, key = grams.ending(order)
            counts = [_unpack(r["counts"]) for r in answers if r["shard"] // shards == order - 1]
            n = np.zeros(len(grams.text))
            if len(last):
                n[last] = np.concatenate(counts)[np.searchsorted(np.unique(key), key)]
            if order == 1:
                base = p = (n + 0.5) / (tokens + 0.5 * (distinct + 1))
                known = n > 0
            else:
                # Something follows every word, so a context was seen as often as it was continued.
                p = p.copy()
                p[last] = (n[last] + PRIOR * p[last]) / (context[last - 1] + PRIOR)
            context = n
        sums = [np.bincount(grams.text, x, len(own)) for x in (known, np.log10(base), np.log10(p))]
        columns = [own["doc_id"], own["trained"], pa.array(grams.size), pa.array(sums[0].astype(np.int64)), pa.array(np.full(len(own), tokens)), pa.array(sums[1]), pa.array(sums[2])]
        return pa.table(columns, ["doc_id", "trained", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    asked = rows.mapInArrow(ask, "shard long, block string, own binary, keys binary, counts binary")
    answered = asked.groupBy("shard").applyInArrow(answer, "block string, shard long, own binary, counts binary, tokens long, nodes long")
    return answered.groupBy("block").applyInArrow(rate, f"doc_id {kind}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
