"""Near duplicates: links between texts whose word shingles are similar enough.

Only sets that share a signature are compared. Small sets follow the PartEnum scheme:
sets of similar size form a band. Similar sets of a band differ in at most k shingles,
so when the domain of shingles is cut into k + 1 parts, two such sets agree on all of at
least one part, whose content is a signature. There k grows with the size, so large sets
get MinHash signatures instead, a fixed number however long the text is: as many as
leave two linked sets without a common one with a chance below :data:`MISSED`.

Equal sets are one class from the start. A large group of near duplicates would
still give a candidate for every two of its classes. So each class is first compared
with a hub, the class that shares most signatures in its group. What is linked to the
hub hangs together. A class that is not differs from the hub in more shingles than
two linked sets may differ in, so a partner must share some of these differences;
only classes that do are compared (prefix filtering on the differences).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backbeat.llm.arrays import SpanHasher, chunks, lower_ascii, mixed, text_bytes, word_spans
from backbeat.llm.components import connected_components
from backbeat.sources.tables import table_path

#: Ratio between the largest sizes of neighbouring bands.
BAND = 1.5
#: Up to so many differing shingles the parts are few, and two similar sets may
#: agree only on parts that are empty in both. They get signatures by three
#: independent partitions, which leaves a chance below one in a million.
FEW_DIFFERENCES = 12
#: The last band whose sets are cut into parts, up to 194 shingles. Beyond it there would
#: be more parts than MinHash signatures.
LAST_BAND = 13
#: Chance that two sets that are just similar enough share no MinHash signature.
MISSED = 1e-9
#: Least hashes that make up one MinHash signature.
HASHES = 4
#: Comparisons of one class handled by one task.
COMPARED_TOGETHER = 2000
#: Places of classes in comparisons that are broadcast to their texts (about 100 MB);
#: more are joined by shuffle.
MAX_BROADCAST_CLASSES = 2_000_000


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words, linked from ``percent`` % Jaccard similarity."""

    words: int = 5
    percent: int = 80

    def most_differences(self, size: int) -> int:
        """Shingles in which two linked sets of at most ``size`` can differ."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    def minhash_signatures(self) -> int:
        """How many MinHash signatures keep the chance of a lost link below MISSED."""
        return math.ceil(math.log(MISSED) / math.log1p(-((self.percent / 100) ** HASHES)))


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and how many come before each
    text (and in all). A text of fewer words, but not none, is one shingle."""
    data, ends = text_bytes(column)
    data = lower_ascii(data)
    starts, stops, firsts = word_spans(data, ends)
    hashes = SpanHasher(data)(starts, stops)
    counts = np.diff(firsts)
    sizes = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(column)), sizes)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + firsts[:-1][owner]
    last = firsts[1:][owner]
    shingles = np.zeros(len(owner), np.uint64)
    for k in range(words):
        there = at + k < last
        shingles[there] = mixed(shingles[there] + hashes[at[there] + k] + np.uint64(k + 1))
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[fresh], np.searchsorted(owner[fresh], np.arange(len(column) + 1))


def _sums(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """Hash of the set of values in each group."""
    values = mixed(values)
    low = np.bincount(group, values & np.uint64(0xFFFFFFFF), groups).astype(np.uint64)
    high = np.bincount(group, values >> np.uint64(32), groups).astype(np.uint64)
    return mixed(mixed(low) + high)


def _classes(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    sizes = np.diff(firsts)
    return _sums(shingles, np.repeat(np.arange(len(sizes)), sizes), len(sizes)).view(np.int64)


def _minhashes(shingles: np.ndarray, firsts: np.ndarray, sets: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """``count`` signatures of each of the sets, none of which is empty: the least
    shingles in HASHES random orders, hashed together."""
    sizes = np.diff(firsts)[sets]
    before = np.cumsum(sizes) - sizes
    values = shingles[np.arange(sizes.sum()) + np.repeat(firsts[:-1][sets] - before, sizes)]
    factors = np.random.default_rng(11).integers(0, 1 << 63, (count, HASHES), dtype=np.uint64)
    for number, orders in enumerate(factors * np.uint64(2) + np.uint64(1)):
        content = np.full(len(sets), number + 1, np.uint64)
        for factor in orders:
            content = mixed(content + np.minimum.reduceat(values * factor, before))
        yield content


def signatures(
    shingles: np.ndarray, firsts: np.ndarray, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Signature keys of all sets and the set that each belongs to."""
    sizes = np.diff(firsts)
    band = np.ceil(np.log(np.maximum(sizes, 1)) / math.log(BAND)).astype(int)
    keys, owners = [], []
    for up in (0, 1):  # a set also joins the next band when it can match a set there
        own = band + up
        smallest = np.floor(BAND ** (own - 1.0)) + 1
        member = (sizes > 0) & ((up == 0) | (sizes * 100 >= similarity.percent * smallest))
        for number in np.unique(own[member & (own <= LAST_BAND)]):
            sets = np.flatnonzero(member & (own == number))
            parts = similarity.most_differences(int(BAND**number)) + 1
            if parts == 1:
                continue  # only equal sets are linked
            owner = np.repeat(np.arange(len(sets)), sizes[sets])
            at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[sets]) - sizes[sets], sizes[sets])
            values = shingles[at + firsts[:-1][sets][owner]]
            for seed in range(3 if parts <= FEW_DIFFERENCES else 1):
                part = (mixed(values + np.uint64(seed)) % np.uint64(parts)).astype(np.int64)
                place = owner * parts + part
                filled = np.flatnonzero(np.bincount(place, minlength=len(sets) * parts))
                content = _sums(values, place, len(sets) * parts)[filled]
                salt = (filled % parts + (int(number) * 3 + seed) * (1 << 40)).astype(np.uint64)
                keys.append(mixed(content + mixed(salt)))
                owners.append(sets[filled // parts])
    # also those that can match a set beyond the last band
    large = np.flatnonzero(sizes * 100 >= similarity.percent * BAND**LAST_BAND)
    if len(large):
        for content in _minhashes(shingles, firsts, large, similarity.minhash_signatures()):
            keys.append(content)
            owners.append(large)
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(keys).view(np.int64), np.concatenate(owners)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and class, those whose key has several classes, with
    the key's first class as pivot. A key may go on in the next batch."""
    key = pivot = last = None
    for batch in batches:
        keys = batch.column("key").to_numpy()
        classes = batch.column("class").to_numpy()
        if key is not None:  # put the open run's pivot and last row in front
            keys, classes = np.append([key, key], keys), np.append([pivot, last], classes)
        fresh = np.append(True, (keys[1:] != keys[:-1]) | (classes[1:] != classes[:-1]))
        keys, classes = keys[fresh], classes[fresh]
        heads = np.append(True, keys[1:] != keys[:-1])
        pivots = classes[np.maximum.accumulate(np.where(heads, np.arange(len(keys)), 0))]
        key, pivot, last = keys[-1], pivots[-1], classes[-1]
        yield pa.RecordBatch.from_pydict({"key": keys[~heads], "class": classes[~heads], "pivot": pivots[~heads]})


def _streamed(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[list[tuple[int, np.ndarray, int, np.ndarray]]]:
    """Per batch the pairs (a, set of a, b, set of b) of rows sorted so that a
    class ``a`` comes before its partners; the sets are sorted."""
    a, own = None, None
    for batch in chunks(batches, "text"):
        shingles, firsts = shingle_sets(batch.column("text"), words)
        right = _classes(shingles, firsts) == batch.column("class").to_numpy()
        found = []
        for n, (first, second) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("a", "b")), strict=True)):
            items = shingles[firsts[n] : firsts[n + 1]]
            if not right[n]:
                continue  # another text can have the same doc_id
            if second is None:
                a, own = first, items
            elif a == first:
                found.append((first, own, second, items))
        yield found


def _inside(items: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each item is among the sorted others."""
    return others[np.minimum(np.searchsorted(others, items), len(others) - 1)] == items


def _compare(batches: Iterator[pa.RecordBatch], similarity: Similarity) -> Iterator[pa.RecordBatch]:
    """The pairs that are similar enough."""
    percent = similarity.percent
    for pairs in _streamed(batches, similarity.words):
        links = []
        for a, own, b, items in pairs:
            common = int(_inside(items, own).sum())
            if 100 * common >= percent * (len(own) + len(items) - common):
                links.append((a, b))
        yield pa.RecordBatch.from_pydict(
            {"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())}
        )


def _differences(batches: Iterator[pa.RecordBatch], similarity: Similarity) -> Iterator[pa.RecordBatch]:
    """Compare each class ``b`` with its hub ``a``; see :data:`DIFFERENCES`.

    Let c be (100 - percent) / (100 + percent), so that linked sets x and y differ
    in at most c (|x| + |y|) shingles. Let dx and dy be their differences from the
    hub h, and let x not be linked to h. Then dx and dy share more than
    (|dy| + c (|h| - |y|)) / 2 shingles, and at least |dx| - c |x| (1 + 100 / percent)
    and at least one. With differences in one order, additions first since they are
    rare, some shared one lies in the prefixes that these bounds leave.
    """
    percent = similarity.percent
    c = (100 - percent) / (100 + percent)
    for pairs in _streamed(batches, similarity.words):
        rows = []
        for a, hub, b, items in pairs:
            added, gone = items[~_inside(items, hub)], hub[~_inside(hub, items)]
            common = len(items) - len(added)
            linked = 100 * common >= percent * (len(hub) + len(items) - common)
            order = np.concatenate([added, gone]).view(np.int64)
            allowed = math.floor(c * len(items) * (1 + 100 / percent) + 1e-9)
            shared = math.floor((len(order) + c * (len(hub) - len(items))) / 2 - 1e-9) + 1
            rows.append(
                {
                    "a": a,
                    "b": b,
                    "linked": linked,
                    "size": len(items),
                    "apart": len(order),
                    "wide": [] if linked else order[: allowed + 1],
                    "narrow": order[: len(order) - max(shared, 1) + 1],
                }
            )
        yield pa.RecordBatch.from_pylist(rows, _DIFFERENCES)


#: For a class ``b`` and its hub ``a``: whether they are linked, the size of ``b``, in
#: how many shingles they differ, and prefixes of these differences. An unlinked class
#: looks with ``wide`` for partners' ``narrow``.
DIFFERENCES = "a long, b long, linked boolean, size long, apart long, wide array<long>, narrow array<long>"
_DIFFERENCES = pa.schema(
    [
        ("a", pa.int64()),
        ("b", pa.int64()),
        ("linked", pa.bool_()),
        ("size", pa.int64()),
        ("apart", pa.int64()),
        ("wide", pa.list_(pa.int64())),
        ("narrow", pa.list_(pa.int64())),
    ]
)


def _together(pairs: DataFrame, texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Texts of the pairs (``a``, ``b``), each ``a`` before its partners. A class with
    many partners is dealt over several tasks. ``chosen`` has a ``doc_id`` for each class.
    Texts are sent, as they take less room than the hashes of their shingles."""
    tasks = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / COMPARED_TOGETHER).cast("int").alias("tasks"))
    leaders = tasks.select(
        F.col("a").alias("class"), "a", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"), F.lit(None).cast("long").alias("b")
    )
    partners = pairs.join(tasks, "a").select(
        F.col("b").alias("class"), "a", F.pmod(F.hash("b"), F.col("tasks")).alias("task"), "b"
    )
    wanted = leaders.unionByName(partners).join(chosen, "class").checkpoint()
    if wanted.count() <= MAX_BROADCAST_CLASSES:
        wanted = F.broadcast(wanted)
    return (
        texts.join(wanted, "doc_id")
        .repartition("a", "task")
        .sortWithinPartitions("a", "task", F.asc_nulls_first("b"))
        .select("a", "b", "class", "text")
    )


def _links(pairs: DataFrame, texts: DataFrame, chosen: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs that are similar enough."""
    rows = _together(pairs, texts, chosen)
    return rows.mapInArrow(lambda batches: _compare(batches, similarity), "a long, b long")


def _hubs(member: DataFrame) -> DataFrame:
    """For each class ``b`` of (``key``, ``class``) rows its hub ``a``: of all
    classes that share a key with it, the one whose keys are shared most, or that
    one's own hub, so that a whole group has the same."""
    shared = member.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    score = member.join(shared, "key").groupBy("class").agg(F.sum("n").alias("score"))
    rank = F.struct("score", "class")
    ranked = member.join(score, "class")
    best = ranked.groupBy("key").agg(F.max(rank).alias("best"))
    hubs = (
        ranked.join(best, "key").groupBy("class").agg(F.max("best").alias("best"))
        .select(F.col("best.class").alias("a"), F.col("class").alias("b"))
    )
    for _ in range(3):
        hubs = hubs.checkpoint()
        hubs = hubs.join(hubs.toDF("above", "a"), "a").select(F.col("above").alias("a"), "b")
    return hubs


def _partners(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes with one hub that can be linked; a pair can come repeatedly.

    They meet at differences from the hub that both prefixes hold. With what is left
    behind the first of these, they must still be able to share enough.
    """
    known = ["a", "b", "size", "apart"]
    looking = compared.where("not linked").select(*known, F.posexplode("wide").alias("at", "item")).alias("x")
    known = compared.select(*known, F.posexplode("narrow").alias("at", "item")).alias("y")
    near = f"""x.a = y.a and x.item = y.item and x.b != y.b
        and 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)
        and 2 * {100 + percent} * least(x.apart - x.at, y.apart - y.at)
            >= {100 + percent} * (x.apart + y.apart) - {100 - percent} * (x.size + y.size)"""
    return looking.join(known, F.expr(near)).select(
        F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")
    )


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text's set holds its distinct shingles; null texts and texts without words
    have none and link with nothing. ``component_id`` is the smallest doc_id
    reachable by links, the row's own included. Rows that repeat an id are
    classed one by one; null ids stay null unless linked to others. Sets are
    compared as 64-bit hashes. Other columns are ignored.
    """
    words = similarity.words

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            shingles, firsts = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "n_shingles": np.diff(firsts), "class": _classes(shingles, firsts)}
            )

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            shingles, firsts = shingle_sets(batch.column("text"), words)
            keys, owners = signatures(shingles, firsts, similarity)
            own = _classes(shingles, firsts)
            _, one = np.unique(own, return_index=True)  # copies sign once
            chosen = np.isin(owners, one)
            yield pa.RecordBatch.from_pydict({"key": keys[chosen], "class": own[owners[chosen]]})

    texts = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    classed = texts.mapInArrow(classes, f"doc_id {kind}, n_shingles long, class long").checkpoint()
    runs = (
        texts.mapInArrow(signed, "key long, class long")
        .repartition("key")
        .sortWithinPartitions("key", "class")
        .mapInArrow(_runs, "key long, class long, pivot long")
        .checkpoint()
    )
    involved = runs.select("class").union(runs.select("pivot")).distinct()
    chosen = (
        classed.where("doc_id is not null").join(involved, "class", "left_semi")
        .groupBy("class").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    )
    member = runs.select("key", "class").unionByName(
        runs.select("key", F.col("pivot").alias("class")).distinct()
    ).checkpoint()
    hubs = _hubs(member).checkpoint()
    compared = _together(hubs.where("a != b"), texts, chosen).mapInArrow(
        lambda batches: _differences(batches, similarity), DIFFERENCES
    ).checkpoint()
    links = compared.where("linked").select("a", "b")
    parts = connected_components(links)
    # classes of one signature with different hubs are compared when still apart
    placed = (
        member.join(parts.withColumnRenamed("node", "class"), "class", "left")
        .join(hubs.withColumnRenamed("b", "class"), "class")
        .select("key", "class", F.coalesce("component", "class").alias("component"), F.col("a").alias("hub"))
    )
    one, other = placed.withColumnRenamed("class", "a"), placed.withColumnRenamed("class", "b").alias("other")
    strangers = (
        one.alias("one").join(other, "key")
        .where("a < b and one.component != other.component and one.hub != other.hub")
        .select("a", "b")
    )
    place = parts.select(F.col("node"), F.col("component"))
    rest = (
        _partners(compared, similarity.percent).unionByName(strangers).distinct()
        .join(place.toDF("a", "part_a"), "a", "left").join(place.toDF("b", "part_b"), "b", "left")
        .where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b"))
        .select("a", "b").checkpoint()
    )
    links = links.unionByName(_links(rest, texts, chosen, similarity))
    parts = connected_components(links)
    whole = classed.join(parts.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "class"))
    ).checkpoint()
    least = whole.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return whole.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The documents without all but one of each group of near duplicates, all
    columns kept. The smallest doc_id stays; of rows that repeat its text, one."""
    classed = near_duplicates(docs, similarity).checkpoint()
    gone = classed.where("doc_id != component_id").select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    repeated = classed.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def run_jaccard_join(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates of the whole ``documents`` table by four-word shingles."""
    docs = spark.read.parquet(table_path(spark, root, "documents"))
    return near_duplicates(docs, Similarity(words=4, percent=85))
