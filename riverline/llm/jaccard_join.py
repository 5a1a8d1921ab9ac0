"""Near copies: an exact similarity join on sets of word n-grams.

Linked sets lack only a few of each other's elements.  With all elements in one order,
the rarest first, each set signs with its first ones, one more than a linked set may
lack: two linked sets then have a signature in common.  Rare n-grams are shared by near
copies and hardly anyone else.

Sets that share a signature form a group.  Instead of all its pairs, each member
is compared with one pivot.  Two members that are not both linked to the pivot
can only be linked if their differences from the pivot overlap: members with a
difference in common are paired.  Where very many have one in common, all differences of the
group are taken from what most of its members have, so that no element is a difference of
more than half of them.  These smaller groups are treated alike, without another look at the texts.
No group is ever held by one task."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from riverline.llm.components import components
from riverline.llm.text_arrays import BLOCK_BYTES, Words, add_columns, blocks, chained, few_rows, mix, saved
from riverline.session import work_path

SMALL = 512  # up to so many members with a difference in common are paired rather than centred anew
PENDING = 300_000  # signatures that a task holds before it hands them on
PART_BYTES = 8 << 20  # text whose signatures meet in one part, about
TURNS = 4  # parts that one task takes, one after another
BITS = 16  # for each id that a filter knows, at least
CELL_BYTES, MOST_CELLS = 128, 1 << 24  # text for each cell of the n-grams' frequencies, and how many cells there are at most
PIECE = 1 << 16  # cells that are counted together


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, sorted by hash, and where each text's begin.
    A text of fewer words is one n-gram; one without words has none."""
    words = Words(texts)
    h, n = words.hashes(), words.count
    text = np.repeat(np.arange(len(n)), np.maximum(n - size + 1, 0))
    place = np.arange(len(text)) - np.searchsorted(text, text) + words.first[text]
    value = chained(h, size)[place]
    for k in range(1, size):
        short = np.flatnonzero(n == k)
        if len(short):
            text = np.append(text, short)
            value = np.append(value, mix(chained(h, k)[words.first[short]] + np.uint64(k)))
    order = np.argsort(value)
    order = order[np.argsort(text[order].astype(np.uint16 if len(n) < 65536 else np.int64), kind="stable")]
    text, value = text[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(n) + 1))


class Limit:
    """Two sets are linked from ``least`` parts of ``whole`` of their union in common on."""

    def __init__(self, least: int, whole: int):
        self.least, self.whole = least, whole

    def lacking(self, size: int | np.ndarray) -> int | np.ndarray:
        """How many elements of a set of this size any set linked to it may lack."""
        return size * (self.whole - self.least) // self.whole

    def most_apart(self, size: str) -> Column:
        """How many elements a set of this size and any set linked to it may have alone."""
        return F.expr(f"({size} + {size} * {self.whole} div {self.least}) * {self.whole - self.least} div {self.whole + self.least}")

    def excess(self, apart: Column, size: Column) -> Column:
        """Two sets are linked if the elements that only one of them has come to no more than zero here, with both their sizes."""
        return apart * (self.whole + self.least) - size * (self.whole - self.least)

    def sampled(self, value: np.ndarray) -> np.ndarray:
        """The same share of elements in every set: enough for a set of its own kind to have
        more elements that no other has than a linked set may lack."""
        share = 2 * (self.whole - self.least) / self.whole
        return mix(value ^ np.uint64(0x7F4A7C15)) <= np.uint64(int(min(1.0, share) * 2**64) - 1)

    def signatures(self, value: np.ndarray, first: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The elements each set signs with, and where each set's begin."""
        size = np.diff(first)
        text = np.repeat(np.arange(len(size)), size)
        value = value[np.lexsort((value, rank, text))]
        signed = np.where(size > 0, self.lacking(size) + 1, 0)
        return value[np.arange(len(value)) - first[text] < signed[text]], np.concatenate([[0], np.cumsum(signed)])


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values.view(np.int64)))


def _deal(keyed: DataFrame, parts: int) -> DataFrame:
    """The ``keys`` of each ``doc_id``, packed by their leading bits: ``part``, 32 more bits
    of each key, and the place of its text in ``ids``.  All keys of a text are dealt from one
    ``origin``.  Keys that differ only in later bits count as equal; that makes more candidates, never fewer."""
    kind, width = keyed.schema["doc_id"].dataType, parts.bit_length() - 1
    schema = T.StructType([T.StructField("part", T.LongType()), T.StructField("keys", T.BinaryType()), T.StructField("of", T.BinaryType()), T.StructField("ids", T.ArrayType(kind)), T.StructField("origin", T.LongType())])

    def packed(pending: list[tuple], origin: int) -> Iterator[pa.RecordBatch]:
        ids, before = pa.concat_arrays([i for _, i, _ in pending]), np.cumsum([0] + [len(i) for _, i, _ in pending])
        keys, of = np.concatenate([k for k, _, _ in pending]), np.concatenate([o + n for (_, _, o), n in zip(pending, before, strict=False)])
        order = np.argsort(keys)
        keys, of = (keys >> np.uint64(32 - width))[order], of[order]
        cuts = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
        for part in np.flatnonzero(np.diff(cuts)):
            here = slice(cuts[part], cuts[part + 1])
            used, place = np.unique(of[here], return_inverse=True)
            blobs = [keys[here].astype(np.uint32).tobytes(), place.astype(np.uint32 if len(used) > 65536 else np.uint16).tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([part]), *[pa.array([x], pa.binary()) for x in blobs], pa.ListArray.from_arrays(pa.array([0, len(used)], pa.int32()), ids.take(pa.array(used))), pa.array([origin])], schema.names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n, origin = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            lists = batch.column(1)
            size = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            pending.append((lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), batch.column(0), np.repeat(np.arange(len(size)), size)))
            n += len(pending[-1][0])
            if n >= PENDING:
                yield from packed(pending, origin)
                pending, n, origin = [], 0, origin + 1
        if n:
            yield from packed(pending, origin)

    few_rows(keyed.sparkSession)
    return keyed.select("doc_id", "keys").mapInArrow(run, schema)


def _meet(keyed: DataFrame, parts: int, shared: bool) -> DataFrame:
    """Which ``keys`` several texts have: ``doc_id`` and ``key`` of each of these, or, if not
    ``shared``, how many keys (``own``) a text has alone.

    Every key travels once, packed with many others.  Where keys meet, one text is
    remembered for each; further ones are passed on at once, so that a key of very many
    texts takes no more room than any other.  A task forgets the keys of a part when the next begins.
    Counts of keys go back packed to where the texts' keys came from, to be added up there."""
    kind = keyed.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("key" if shared else "own", T.LongType())])
    counts = T.StructType([T.StructField("origin", T.LongType()), T.StructField("ids", T.ArrayType(kind)), T.StructField("own", T.ArrayType(T.LongType()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, told, pending, n = np.zeros(0, np.uint64), pa.array([], arrow), np.zeros(0, bool), [], 0
        origins = np.zeros(0, np.int64)
        now, alone = None, []

        def meet() -> Iterator[pa.RecordBatch]:
            nonlocal keys, ids, told, origins
            every, of = np.concatenate([keys, *[k for k, _, _ in pending]]), pa.concat_arrays([ids, *[i for _, i, _ in pending]])
            come = np.concatenate([origins, *[np.full(len(k), o) for k, _, o in pending]])
            order = np.argsort(every, kind="stable")
            every = every[order]
            starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
            size = np.diff(np.append(starts, len(every)))
            before = np.concatenate([told, np.zeros(len(every) - len(told), bool)])[order]
            tell = np.flatnonzero(np.repeat(size > 1, size) & ~before) if shared else []
            for i in range(0, len(tell), 50_000):
                rows = tell[i : i + 50_000]
                yield pa.RecordBatch.from_arrays([of.take(pa.array(order[rows])), pa.array(every[rows].view(np.int64))], schema.names)
            keys, ids, told = every[starts], of.take(pa.array(order[starts])), before[starts] | (size > 1)
            origins = come[order[starts]]

        def lone() -> pa.Table:
            """How many keys each text has alone in the part that ends."""
            rows = pa.table({"origin": origins[~told], "id": ids.filter(pa.array(~told))})
            return rows.group_by(["origin", "id"]).aggregate([([], "count_all")])

        for batch in batches:
            for part, blob, places, of, origin in zip(*batch.columns, strict=True):
                if part.as_py() != now:
                    if n:
                        yield from meet()
                    if not shared:
                        alone.append(lone())
                    keys, ids, told, origins, pending, n, now = keys[:0], ids[:0], told[:0], origins[:0], [], 0, part.as_py()
                some = np.frombuffer(blob.as_buffer(), np.uint32).astype(np.uint64) + (np.uint64(part.as_py()) << np.uint64(32))
                place = np.frombuffer(places.as_buffer(), np.uint32 if len(of.values) > 65536 else np.uint16)
                pending.append((some, of.values.take(pa.array(place)), origin.as_py()))
                n += len(some)
                if n >= max(len(keys), PENDING // 4):
                    yield from meet()
                    pending, n = [], 0
        if n:
            yield from meet()
        if not shared:
            own = pa.concat_tables([*alone, lone()]).group_by(["origin", "id"]).aggregate([("count_all", "sum")]).sort_by("origin").combine_chunks()
            origin = own["origin"].to_numpy()
            cuts = np.append(np.flatnonzero(np.diff(origin, prepend=-1)), len(origin))
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                lists = [pa.ListArray.from_arrays(pa.array([0, j - i], pa.int32()), own[c].slice(i, j - i).combine_chunks()) for c in ("id", "count_all_sum")]
                yield pa.RecordBatch.from_arrays([pa.array([origin[i]]), *lists], counts.names)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []

        def total() -> pa.RecordBatch:
            own = pa.concat_tables(parts).group_by("id").aggregate([("own", "sum")]).combine_chunks()
            return pa.RecordBatch.from_arrays([own[c].combine_chunks() for c in ("id", "own_sum")], schema.names)

        for batch in batches:
            for origin, ids, own in zip(*batch.columns, strict=True):
                if parts and origin.as_py() != now:
                    yield total()
                    parts = []
                now = origin.as_py()
                parts.append(pa.table({"id": ids.values, "own": own.values}))
        if parts:
            yield total()

    arrow = to_arrow_type(kind)
    met = _deal(keyed, parts).repartitionById(parts // TURNS, (F.col("part") / TURNS).cast("int")).sortWithinPartitions("part").mapInArrow(run, schema if shared else counts)
    return met if shared else met.repartition("origin").sortWithinPartitions("origin").mapInArrow(add_up, schema)


def _cells(value: np.ndarray, cells: int) -> np.ndarray:
    return (mix(value + np.uint64(5)) & np.uint64(cells - 1)).astype(np.int64)


def _ranks(texts: DataFrame, size: int, cells: int) -> np.ndarray:
    """How frequent the n-grams of ``texts`` are, by ``_cells``, in steps that a byte holds.
    N-grams in one cell count together: that may cost comparisons, but loses no link."""
    schema = T.StructType([T.StructField("piece", T.LongType()), T.StructField("cells", T.BinaryType())])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            at = np.sort(np.concatenate(pending))
            cuts = np.searchsorted(at, np.arange(cells // PIECE + 1) * PIECE)
            pieces = np.flatnonzero(np.diff(cuts))
            inside = (at % PIECE).astype(np.uint16)
            return pa.RecordBatch.from_arrays([pa.array(pieces), pa.array([inside[cuts[p] : cuts[p + 1]].tobytes() for p in pieces], pa.binary())], schema.names)

        pending, n = [], 0
        for batch in (part for whole in batches for part in blocks(whole, 0)):
            pending.append(_cells(shingle_sets(batch.column(0), size)[0], cells))
            n += len(pending[-1])
            if n >= PENDING:
                yield packed()
                pending, n = [], 0
        if n:
            yield packed()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, some in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts[piece] = counts.get(piece, 0) + np.bincount(np.frombuffer(some.as_buffer(), np.uint16), minlength=PIECE)
        for piece, n in counts.items():
            steps = np.minimum(8 * np.log2(n + 1), 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([steps.tobytes()], pa.binary())], schema.names)

    few_rows(texts.sparkSession)
    ranks = np.zeros(cells, np.uint8)
    for piece, steps in texts.select(F.col("text").cast("string")).mapInArrow(deal, schema).repartition("piece").mapInArrow(count, schema).collect():
        ranks[piece * PIECE : (piece + 1) * PIECE] = np.frombuffer(steps, np.uint8)
    return ranks


def _compare(pairs: DataFrame, texts: DataFrame, size: int, limit: Limit) -> DataFrame:
    """``pairs`` (``a``, ``b``, ``star``) with whether they are ``linked``, the ``size`` of ``a`` and, for pairs
    with a pivot (``star``), the elements in only one of the two: ``apart``.

    Those of ``a`` alone are the smaller numbers and come first, as other members of ``b``'s
    group seldom have them.

    Compressed texts travel, as they take a third of the room of their sets."""
    kind = pairs.schema["a"].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole, 3, BLOCK_BYTES // 4)):
            linked, sizes, apart = [], [], []
            packed = pa.concat_arrays(batch.columns[3:]).dictionary_encode()
            value, first = shingle_sets(pa.array([zlib.decompress(x.as_buffer()) for x in packed.dictionary], pa.binary()).view(pa.string()), size)
            value = value >> np.uint64(2)
            places = packed.indices.to_numpy().reshape(2, -1)
            for star, i, j in zip(batch.column(2), *places, strict=True):
                x, y = value[first[i] : first[i + 1]], value[first[j] : first[j + 1]]
                only = np.concatenate([np.setdiff1d(x, y, assume_unique=True), np.setdiff1d(y, x, assume_unique=True) | np.uint64(1 << 62)])
                union = (len(x) + len(y) + len(only)) // 2
                linked.append(limit.whole * (union - len(only)) >= limit.least * union)
                sizes.append(len(x))
                apart.append(only if star.as_py() else only[:0])
            cuts = np.concatenate([[0], np.cumsum([len(d) for d in apart])])
            flat = np.concatenate(apart) if apart else np.zeros(0, np.uint64)
            made = [pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()), _packed(flat, cuts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *made], schema.names)

    # Only texts that are compared travel, and pivots are few.
    left, right = (_among(texts, pairs.select(F.col(c).alias("doc_id"))).select(F.col("doc_id").alias(c), F.col("packed").alias(f"{c}_packed")) for c in ("a", "b"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "star", "a_packed", "b_packed")
    rest = [("star", T.BooleanType()), ("linked", T.BooleanType()), ("size", T.LongType()), ("apart", T.ArrayType(T.LongType()))]
    schema = T.StructType([T.StructField(name, of) for name, of in [("a", kind), ("b", kind), *rest]])
    return joined.mapInArrow(run, schema)


def _centred(groups: DataFrame, limit: Limit) -> tuple[DataFrame, DataFrame]:
    """``groups`` with differences from what most members have instead of those from the old
    centre, and links (``a``, ``b``) to the member of each group that is nearest to the new one.

    Two linked members whose differences do not overlap are both linked to that member, as it has the
    least excess of all; differences alone show that."""
    members = groups.groupBy("group").agg(F.count("*").alias("members"))
    often = groups.select("group", F.explode("apart").alias("element")).groupBy("group", "element").count().join(F.broadcast(members), "group")
    usual = members.join(often.where("2 * count > members").groupBy("group").agg(F.collect_list("element").alias("usual")), "group", "left")
    usual = usual.select("group", F.coalesce("usual", F.array().cast("array<bigint>")).alias("usual"))
    apart = F.array_sort(F.concat(F.array_except("apart", "usual"), F.array_except("usual", "apart")))
    moved = groups.join(F.broadcast(usual), "group").select("group", "a", "size", apart.alias("apart"))
    moved = saved(moved.withColumn("excess", limit.excess(F.size("apart"), F.col("size"))))
    nearest = moved.groupBy("group").agg(F.min(F.struct("excess", "a")).alias("nearest"))
    moved = moved.join(F.broadcast(nearest), "group").withColumn("near", F.col("excess") + F.col("nearest.excess") <= 0)
    return moved.select("group", "a", "size", "apart", "near"), moved.where("near and a != nearest.a").select("a", F.col("nearest.a").alias("b"))


def _overlapping(groups: DataFrame, limit: Limit) -> tuple[DataFrame, DataFrame]:
    """Pairs (``a``, ``b``) of members that may be linked as their differences overlap, though
    not both are ``near`` their centre; and the members of groups too large to be paired, as new ``groups``.

    Linked sets differ by a bounded number of elements, so if their differences overlap as
    they must, they do within that number plus one in any common order."""
    state = [F.count("*").alias("members"), F.min("near").alias("whole")]
    first = F.slice("apart", F.lit(1), (limit.most_apart("size") + 1).cast("int"))
    rows = groups.select("group", "a", "size", F.size("apart").alias("n"), "near", F.posexplode(first).alias("place", "element"))
    rows = rows.withColumn("spot", F.xxhash64("group", "element")).drop("element", "group")
    shared = saved(rows.groupBy("spot").agg(*state).where("members > 1 and not whole"))
    # Most differences are a single member's; they go before rows travel.
    grouped = _among(rows, shared.select("spot"), "spot").join(shared.select("spot", "members"), "spot")
    few = grouped.where(F.col("members") <= SMALL).drop("members")
    other = few.select("spot", *[F.col(c).alias(f"c_{c}") for c in ("a", "size", "n", "near", "place")])
    # The overlap that two linked sets must have leaves few places for its first element.
    most = F.floor((F.col("size") + F.col("c_size")) * (limit.whole - limit.least) / (limit.whole + limit.least) + 1e-6)
    early = (2 * F.col("place") <= F.col("n") - F.col("c_n") + most) & (2 * F.col("c_place") <= F.col("c_n") - F.col("n") + most)
    pairs = few.join(other, "spot").where(F.expr("a < c_a and not (near and c_near)") & early).select("a", F.col("c_a").alias("b")).distinct()
    large = shared.where(F.col("members") > SMALL).select("spot")
    again = groups.withColumn("spot", F.explode(F.transform(first, lambda e: F.xxhash64("group", e)))).join(F.broadcast(large), "spot")
    return pairs, again.select(F.col("spot").alias("group"), "a", "size", "apart", "near")


def _links(stars: DataFrame, texts: DataFrame, size: int, limit: Limit) -> DataFrame:
    """Links (``a``, ``b``) that connect all linked members of the groups in ``stars``
    (member ``a``, pivot ``b``).

    Each time that a group is centred anew, those that come of it have half its members at most, so the rounds end."""
    spark, path = stars.sparkSession, work_path(stars.sparkSession, "compared")
    new = _compare(stars.withColumn("star", F.lit(True)), texts, size, limit)
    new.write.parquet(path)
    known = spark.read.schema(new.schema).parquet(path)
    links = known.where("linked").select("a", "b")
    torn = saved(known.groupBy("b").agg(F.count("*").alias("members"), F.min("linked").alias("whole")).where("members > 1 and not whole"))
    groups = _among(known, torn.select("b"), "b").join(torn.select("b", "members"), "b")
    groups = groups.select(F.xxhash64("b").alias("group"), "a", "size", "apart", F.col("linked").alias("near"), "members")
    pairs, _ = _overlapping(groups.where(F.col("members") <= SMALL), limit)
    groups = saved(groups.where(F.col("members") > SMALL).drop("members"))
    while not groups.isEmpty():
        centred, certain = _centred(groups, limit)
        more, groups = _overlapping(centred, limit)
        links, pairs, groups = links.union(certain), saved(pairs.union(more)), saved(groups)
    return links.union(_compare(pairs.distinct().withColumn("star", F.lit(False)), texts, size, limit).where("linked").select("a", "b"))


def _sifted(single: DataFrame, classes: DataFrame, size: int, limit: Limit, parts: int) -> DataFrame:
    """``doc_id`` of the texts that may have links.  One with more n-grams of its own than a
    linked text may lack has none; some of its n-grams, the same ones in every text,
    are enough to show that."""

    def some(texts: pa.Array) -> list:
        value, first = shingle_sets(texts, size)
        taken = limit.sampled(value)
        return [_packed(value[taken], np.concatenate([[0], np.cumsum(taken)])[first])]

    keys = [T.StructField("keys", T.ArrayType(T.LongType()))]
    own = _meet(add_columns(single, ["doc_id"], keys, some), parts, shared=False).groupBy("doc_id").agg(F.sum("own").alias("own"))
    bound = F.expr(f"n * {limit.whole - limit.least} div {limit.whole}")
    named = classes.select(F.col("first_id").alias("doc_id"), "n")
    return named.select("doc_id").join(own.join(named, "doc_id").where(F.col("own") > bound).select("doc_id"), "doc_id", "left_anti")


def near_copies(docs: DataFrame, size: int = 3, least: int = 90, whole: int = 100) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Texts are linked when their sets of ``size``-word n-grams (A-Z lower-cased)
    have a Jaccard similarity of ``least``/``whole`` or more; the component is
    the smallest id reachable.  Null and empty texts have no n-grams and no
    links.  Rows with the same id count as one document; those without id have
    no component."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    limit = Limit(least, whole)
    parts = 1 << max(5, int(total / PART_BYTES).bit_length())
    lists = [T.StructField("keys", T.ArrayType(T.LongType()))]

    def digest(texts: pa.Array) -> list:
        value, first = shingle_sets(texts, size)
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value ^ np.uint64(c)))]) for c in (0x51ED27, 0xA24BAED4)]
        return [np.diff(first), *((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums)]

    signed = saved(add_columns(docs, ["doc_id"], [T.StructField(c, T.LongType()) for c in ("n_shingles", "set_a", "set_b")], digest))
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = saved(usable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n")))
    single = _among(docs.where("doc_id is not null").select("doc_id", "text"), classes.select(F.col("first_id").alias("doc_id")))

    likely = _among(single, saved(_sifted(single, classes, size, limit, parts)))
    cells = min(MOST_CELLS, max(PIECE, 1 << int(total / CELL_BYTES).bit_length()))
    ranks = docs.sparkSession.sparkContext.broadcast(_ranks(likely, size, cells))

    def sign(texts: pa.Array) -> list:
        value, first = shingle_sets(texts, size)
        return [_packed(*limit.signatures(value, first, ranks.value[_cells(value, cells)]))]

    buckets = saved(_meet(add_columns(likely, ["doc_id"], lists, sign), parts, shared=True))
    # The pivot is the member that shares most with others: the original rather than an edited copy.
    ranked = buckets.join(buckets.groupBy("doc_id").agg(F.count("*").alias("popular")), "doc_id")
    pivots = ranked.groupBy("key").agg(F.max(F.struct("popular", "doc_id")).alias("top")).select("key", F.col("top.doc_id").alias("b"))
    stars = saved(ranked.join(pivots, "key").where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct())

    taking = _among(docs.select("doc_id", "text"), stars.select(F.col("a").alias("doc_id")).union(stars.select("b")))

    def packed(texts: pa.Array) -> list:
        return [pa.array([zlib.compress(x.as_buffer()) for x in pc.fill_null(texts, "")], pa.binary())]

    found = components(_links(stars, saved(add_columns(taking, ["doc_id"], [T.StructField("packed", T.BinaryType())], packed)), size, limit))

    named = classes.join(found.withColumnRenamed("id", "first_id"), "first_id", "left")
    named = named.select("set_a", "set_b", F.coalesce("component", "first_id").alias("component_id"))
    out = signed.join(named, ["set_a", "set_b"], "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).otherwise(F.col("doc_id")).alias("component_id"))


def _marked(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with the column ``known``: true wherever the ``key`` is among ``ids``, and for
    few others.  Ids are known by a bit each, so rows stay where they are however many ids there are."""
    room = BITS * max(2048, ids.count())
    place = F.pmod(F.xxhash64(key), F.lit(room)) + 1
    bits = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return docs.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("bucket"), "left").select(*docs.columns, known.alias("known"))


def _among(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` is among ``ids``, and a few others."""
    return _marked(docs, ids, key).where("known").drop("known")


def first_of_each(docs: DataFrame, size: int = 3, least: int = 90, whole: int = 100) -> DataFrame:
    """The rows of ``docs`` with the smallest id of each component of near
    copies, linked as in ``near_copies``.  Of rows with the same id one stays;
    rows without id, text or words stay."""
    found = saved(near_copies(docs, size, least, whole).where("doc_id is not null"))
    later = saved(found.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n")).where("doc_id != first or n > 1"))
    rows = _marked(docs.select("doc_id", F.struct(*[docs[c] for c in docs.columns]).alias("row")), later.select("doc_id"))
    single = rows.where("not known").select("row.*")
    some = rows.where("known").join(later, "doc_id", "left")
    alone = some.where("first is null").select("row.*")
    repeated = some.where("doc_id = first").dropDuplicates(["doc_id"]).select("row.*")
    return single.unionByName(alone).unionByName(repeated)
