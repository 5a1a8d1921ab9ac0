"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Word separators are ASCII in every definition used here, so texts are cut and
hashed byte by byte without decoding them.  Work goes in blocks of half
a megabyte, whatever the size of the Arrow batches or of single texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riverline.session import checkpoint_dir

BLOCK_BYTES = 512 << 10
BATCH_ROWS = 1000

_byte = np.arange(256)
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
# Words of letters and digits: a-z (after lower-casing A-Z), 0-9 and everything beyond ASCII.
ALNUM = ((LOWER >= 97) & (LOWER <= 122)) | ((_byte >= 48) & (_byte <= 57)) | (_byte >= 128)
# Words between white space: everything but space and \t \n \v \f \r.
NONSPACE = ~((_byte == 32) | ((_byte >= 9) & (_byte <= 13)))

_P = np.uint64(0x9E3779B97F4A7C15)
_P_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next block."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[name] = np.multiply.accumulate(steps)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xCA5A826395121157)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of a block of texts.

    ``data`` holds the texts' bytes one after another, text ``i`` at
    ``offsets[i]:offsets[i + 1]``; word ``j`` is ``data[start[j]:end[j]]``, and
    the words of text ``i`` are ``first[i]:first[i + 1]``."""

    def __init__(self, texts: pa.Array, is_word: np.ndarray = NONSPACE):
        self.data, self.offsets = text_bytes(texts)
        inside = is_word[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The row of every word's text."""
        return np.repeat(np.arange(len(self.count)), self.count)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word with A-Z lower-cased."""
        n = len(self.data)
        if not len(self.start):
            return np.zeros(0, np.uint64)
        total = np.zeros(n + 1, np.uint64)
        value = LOWER[self.data].astype(np.uint64) + np.uint64(1)
        np.cumsum(value * _power("up", _P, n), out=total[1:])
        return mix((total[self.end] - total[self.start]) * _power("down", _P_INVERSE, n)[self.start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64, len(texts) + 1, texts.offset * 8)
    low, high = int(offsets[0]), int(offsets[-1])
    return np.frombuffer(data, np.uint8, high - low, low) if high > low else np.zeros(0, np.uint8), offsets - low


def chained(h: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` values, by the place of its first one."""
    n = max(0, len(h) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out = out * _P + h[j : j + n]
    return mix(out)


def blocks(batch: pa.RecordBatch, column: int, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``limit`` bytes of text, one row at least."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = size[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(size, done + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def few_rows(spark: SparkSession) -> None:
    """Hand tasks at most ``BATCH_ROWS`` texts at a time: whole texts are long rows."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting, "0")) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def add_columns(
    docs: DataFrame, keep: list[str], fields: list[StructField], compute: Callable[[pa.Array], list], text: str = "text"
) -> DataFrame:
    """The columns ``keep`` of every row, then those that ``compute`` makes of
    the texts of a block.  One pass, no shuffle; other columns are not read.
    ``text`` may be a field of a kept struct, as in ``row.text``."""
    schema = StructType([docs.schema[c] for c in keep] + fields)
    struct, _, name = text.partition(".")
    inside = keep.index(struct) if name else None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if inside is not None:
                batch = batch.append_column("_text", pc.struct_field(batch.column(inside), name))
            for part in blocks(batch, len(keep)):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part.column(len(keep)))]
                yield pa.RecordBatch.from_arrays(part.columns[: len(keep)] + made, names=schema.names)

    few_rows(docs.sparkSession)
    texts = [] if name else [docs[text].cast("string").alias("_text")]
    return docs.select(*[docs[c] for c in keep], *texts).mapInArrow(run, schema)


def fold(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def about(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """Some ``bound`` of the rows, chosen by a hash of ``key``; all rows when
    there are fewer.  The choice is the same in every run."""
    n = rows.count()
    if n <= bound:
        return rows
    return rows.where(F.pmod(F.xxhash64(rows[key], F.lit("sample")), F.lit(1 << 30)) < int(bound / n * (1 << 30)))


def about_each(rows: DataFrame, group: str, key: str, bound: int) -> DataFrame:
    """Some ``bound`` of the rows of each value of ``group``, chosen as in
    ``about``; all rows of a value that has fewer."""
    share = rows.groupBy(group).agg(F.least(F.lit(1.0), bound / F.count("*")).alias("_share"))
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30))
    return rows.join(F.broadcast(share), group).where(place < F.col("_share") * (1 << 30)).drop("_share")


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed now and read from the shared checkpoint folder from here on."""
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
