"""Remove lines that repeat, exactly or nearly, across documents.

A long line counts as several passages, cut at words chosen by their hash, so that a
text repeated in two lines is cut alike wherever it stands. Passages are compared
in normalised form: equal ones by hash, similar ones by blocks of their words. Two
passages become candidates when they begin or end with the same words for half of
their length (a third in long ones), so a change that leaves one end alone is never
missed, whatever the length. Candidates are linked when their edit similarity is high
enough. Where many share a block, a 112-bit SimHash of the words brings similar ones
together, which are compared first; then all that are not yet connected are compared
with each other. One occurrence of each connected group stays. Equal lines count however short they are, similar ones from a least number
of letters on.

Texts are split and hashed in Arrow batches; grouping, joins and the comparison of
candidates are built-in expressions.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from backbeat.llm.arrays import SpanHasher, chunks, lower_ascii, mixed, text_bytes, unused_names
from backbeat.llm.components import connected_components
from backbeat.sources.fs import new_scratch_dir
from backbeat.sources.tables import table_path

#: Longer lines are cut. A word starts a passage when its hash is the least among so
#: many words on either side, which gives passages of about twice as many words.
LONGEST_LINE = 510
WORDS_AROUND = 6
#: Bytes of a passage where no word was chosen for long. What is left joins the last
#: passage when it has no more than half as many, so none has more than 510 bytes or
#: 255 words.
PASSAGE_BYTES = 340
#: Letters and digits from which on passages are compared for similarity. In shorter
#: ones, such as dates and headings with a number, one other letter is another meaning.
#: Parts of a line that are shorter stay, also when equal.
LEAST_LETTERS = 16
LEAST_SIMILARITY = 0.8
#: Parts of lines must also agree in so many letters at both ends.
END_LETTERS = 8
#: Every eighth bit of a hash, each as the lowest bit of a byte. Seven bytes are used.
LANES = np.uint64(0x0001010101010101)
BITS = 56
#: Hashes of a passage's first and last words. Passages that share one are compared.
BLOCKS = ("head", "tail", "head_longer", "tail_longer")
#: Words from which on a block is a third of the passage. Several changes in a long one
#: are then more likely to leave a block alone.
LONG_WORDS = 24
#: Passages that share half of their words differ in about 37 of the 112 bits. In large
#: buckets those that differ in fewer are compared first.
MOST_BITS = 34
#: Neighbours in a bucket that a passage is compared with first, besides the bucket's first.
NEIGHBOURS = 3
#: Passages of a large bucket that one task compares with all others of it.
PASSAGES_PER_TASK = 1_000
#: Rows from which on a group is large, such as a line that stands in many documents.
LARGE_GROUP = 1_000

#: Letters and digits in lower case, and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_IN_WORD = np.array([WORD.match(bytes([code])) is not None for code in range(256)])
#: First byte of characters from U+0800 on. Many scripts there have no spaces, so each
#: such character counts as a word, hashed together with the next.
WIDE = 0xE0


def _words(lowered: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of what is hashed for every word. None goes across one of the edges."""
    inside = _IN_WORD[lowered]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins |= lowered >= WIDE
    edges = edges[edges < len(lowered)]
    begins[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | begins[1:]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    pairs = np.flatnonzero((lowered[starts[:-1]] >= WIDE) & (stops[:-1] == starts[1:]) & ~np.isin(starts[1:], edges))
    ends = stops.copy()
    ends[pairs] = stops[pairs + 1]
    return starts, ends


def _chosen_words(words: np.ndarray, hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Starts of the words that begin a passage in the lines from ``starts`` to
    ``stops``. Only the words around a word decide, so its place does not matter."""
    value = mixed(hashes[:-1] + hashes[1:] * np.uint64(3))
    least = np.ones(len(value), bool)
    for n in range(1, WORDS_AROUND + 1):
        least[n:] &= value[n:] < value[:-n]
        least[:-n] &= value[:-n] <= value[n:]
    first = np.searchsorted(words, starts) + WORDS_AROUND
    last = np.searchsorted(words, stops) - WORDS_AROUND - 1
    some = np.flatnonzero(least)
    line = np.searchsorted(first, some, "right") - 1
    return words[some[(line >= 0) & (some < last[line])]]


def split(data: np.ndarray, ends: np.ndarray, hasher: SpanHasher | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start of every passage of all texts, with the end of the last, and the number
    of passages before each text (and in all). Line breaks belong to the line before.
    ``hasher`` is that of the lower-cased data, if there is one already.
    """
    size = len(data)
    starts = np.unique(np.concatenate([ends, np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < size]
    stops = np.append(starts[1:], size)[: len(starts)]
    long = stops - starts - (data[stops - 1] == 10) > LONGEST_LINE
    if long.any():
        lowered = lower_ascii(data)
        words, closes = _words(lowered, ends)
        if len(words) > 2 * WORDS_AROUND:
            hashes = (hasher or SpanHasher(lowered))(words, closes)
            starts = np.union1d(starts, _chosen_words(words, hashes, starts[long], stops[long]))
            stops = np.append(starts[1:], size)
    length = stops - starts - (data[stops - 1] == 10)
    count = np.maximum(1, -(-(length - PASSAGE_BYTES // 2) // PASSAGE_BYTES))
    first = np.cumsum(count) - count
    within = np.arange(count.sum()) - np.repeat(first, count)
    cuts = np.repeat(starts, count) + within * PASSAGE_BYTES
    for _ in range(3):  # never inside a character
        cuts = cuts - ((within > 0) & (data[cuts] & 0xC0 == 0x80))
    return np.append(cuts, size), np.searchsorted(cuts, ends)


def _majority(words: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The bits that more than half of each passage's word hashes have. A sum counts
    seven bits at once, a byte for each."""
    result = np.zeros(len(first), np.uint64)
    for shift in range(8):
        votes = np.add.reduceat((words >> np.uint64(shift)) & LANES, first)
        for bit in range(shift, BITS, 8):
            most = ((votes >> np.uint64(bit - shift)) & np.uint64(255)) * np.uint64(2) > count
            result |= most.astype(np.uint64) << np.uint64(bit)
    return result


def _blocks(words: np.ndarray, first: np.ndarray, count: np.ndarray, place: np.ndarray) -> dict[str, np.ndarray]:
    """Hashes of each passage's first and last words, 0 for none.

    A passage with one word more or less can have longer or shorter blocks, so where
    the next length would, there is a second pair; it is 0 where it would be the same.
    """
    step = np.uint64(0x9E3779B97F4A7C15)
    behind = np.repeat(count, count) - 1 - place
    sums = []
    for places, side in ((place, 1), (behind, 2)):
        values = mixed(words + places.astype(np.uint64) * step + np.uint64(side))
        sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)]))
    share = np.where(count >= LONG_WORDS, 3, 2)
    size, longer = count // share, (count + 1) // share
    found = {}
    for name, size in (("", size), ("_longer", np.where(longer > size, longer, 0))):
        found[f"head{name}"] = sums[0][first + size] - sums[0][first]
        found[f"tail{name}"] = sums[1][first + count] - sums[1][first + count - size]
    return found


def hashed_passages(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Every line with a word and every long enough part of one: the number of its
    ``text``, its place ``at`` there, ``start`` and ``stop``, the hash ``passage`` of its
    words in order, those of its BLOCKS, the halves ``one`` and ``two`` of its SimHash, and whether it is
    ``long`` enough to be compared for similarity and a ``whole`` line."""
    lowered = lower_ascii(data)
    hasher = SpanHasher(lowered)
    cuts, before = split(data, ends, hasher)
    starts, closes = _words(lowered, cuts)
    words = hasher(starts, closes)
    first = np.searchsorted(starts, cuts)
    count = np.diff(first)
    some = np.flatnonzero(count)
    first, count = first[some], count[some].astype(np.uint64)
    if not len(some):
        first = np.zeros(0, np.int64)
        words = np.zeros(1, np.uint64)
    place = np.arange(len(starts)) - np.repeat(first, count.astype(np.int64))
    ordered = mixed(words[: len(starts)] + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    found = {
        "passage": np.add.reduceat(ordered, first) if len(some) else words[:0],
        **_blocks(words[: len(starts)], first, count.astype(np.int64), place),
        "one": _majority(words, first, count),
        "two": _majority(mixed(words + np.uint64(1)), first, count),
    }
    text = np.searchsorted(before, some, "right") - 1
    found = {name: values.view(np.int64) for name, values in found.items()}
    found |= {"text": text, "at": some - before[text], "start": cuts[some], "stop": cuts[some + 1]}
    letters = np.append(0, np.cumsum(_IN_WORD[lowered] & (lowered & 0xC0 != 0x80)))
    found["long"] = letters[found["stop"]] - letters[found["start"]] >= LEAST_LETTERS
    edge = np.isin(cuts, ends) | (data[cuts - 1] == 10) if len(data) else np.ones(len(cuts), bool)
    found["whole"] = edge[some] & edge[some + 1]
    enough = found["long"] | found["whole"]
    return {name: values[enough] for name, values in found.items()}


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        found = hashed_passages(*text_bytes(batch.column("text")))
        columns = {"doc_id": batch.column("doc_id").take(pa.array(found["text"]))}
        columns["at"] = pa.array(found["at"].astype(np.int32))
        columns["passage"] = pa.array(found["passage"])
        yield pa.RecordBatch.from_pydict(columns)


def _comparable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the passages long enough to be compared for similarity. Passages that
    repeat within a batch are sent once."""
    for batch in chunks(batches, "text"):
        found = hashed_passages(*text_bytes(batch.column("text")))
        long = np.flatnonzero(found["long"])
        long = long[np.unique(found["passage"][long], return_index=True)[1]]
        yield pa.RecordBatch.from_pydict({name: pa.array(found[name][long]) for name in ("passage", *BLOCKS)})


def _chosen(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Text number and place, as one number, of the places listed in a column."""
    places = batch.column(column)
    return (pc.list_parent_indices(places).to_numpy().astype(np.int64) << 32) + pc.list_flatten(places).to_numpy()


def _normal_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with single spaces between them, and SimHash, of the passages listed in ``places``."""
    for batch in chunks(batches, "text"):
        data, ends = text_bytes(batch.column("text"))
        found = hashed_passages(data, ends)
        some = np.flatnonzero(np.isin((found["text"].astype(np.int64) << 32) + found["at"], _chosen(batch, "places")))
        normal = [
            b" ".join(WORD.findall(data[found["start"][i] : found["stop"][i]].tobytes().lower())).decode() for i in some
        ]
        yield pa.RecordBatch.from_pydict(
            {
                "passage": pa.array(found["passage"][some]),
                "normal": pa.array(normal, pa.string()),
                "whole": pa.array(found["whole"][some]),
                "one": pa.array(found["one"][some]),
                "two": pa.array(found["two"][some]),
            }
        )


def _joined(passages: list[bytes], stays: np.ndarray) -> str:
    """The passages that stay. A line that loses its end keeps its line break."""
    text = bytearray()
    for passage, kept in zip(passages, stays):
        if kept:
            text += passage
        elif passage.endswith(b"\n") and text and not text.endswith(b"\n"):
            text += b"\n"
    return text.rstrip(b"\n").decode()


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows without the passages listed in their last column, which goes too."""
    for batch in chunks(batches, "text"):
        data, ends = text_bytes(batch.column("text"))
        cuts, before = split(data, ends)
        listed = _chosen(batch, batch.schema.names[-1])
        stays = np.ones(len(cuts), bool)
        stays[before[listed >> 32] + (listed & 0xFFFFFFFF)] = False
        texts = [
            _joined(
                [data[cuts[i] : cuts[i + 1]].tobytes() for i in range(before[row], before[row + 1])],
                stays[before[row] : before[row + 1]],
            )
            for row in np.unique(listed >> 32)
        ]
        changed = np.zeros(batch.num_rows, bool)
        changed[listed >> 32] = True
        columns = dict(zip(batch.schema.names[:-1], batch.columns))
        new = {"text": texts, "n_chars": [len(t) for t in texts]}
        for name in new.keys() & columns.keys():
            old = columns[name]
            columns[name] = pc.replace_with_mask(old, pa.array(changed), pa.array(new[name], old.type))
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Each row with the columns of its group. ``size`` tells how many rows a group has:
    those of large ones, of which there are few, stay where they are."""
    large = F.broadcast(groups.where(F.col("size") >= LARGE_GROUP).drop("size"))
    small = groups.where(F.col("size") < LARGE_GROUP).drop("size")
    return rows.join(large, key).unionByName(rows.join(large, key, "left_anti").join(small, key))


def _written(table: DataFrame) -> DataFrame:
    """The table, stored in the shared checkpoint folder, where it takes less room
    than a checkpoint."""
    folder = new_scratch_dir(table.sparkSession, "passages")
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _with_places(docs: DataFrame, places: DataFrame, column: str, how: str) -> DataFrame:
    """Documents with the list of the places (``doc_id``, ``at``) that concern them."""
    doc, column = unused_names(docs, "doc", column)
    listed = places.groupBy(F.col("doc_id").alias(doc)).agg(F.collect_set("at").alias(column))
    return docs.join(listed, docs["doc_id"].eqNullSafe(F.col(doc)), how).drop(doc)


def shared_blocks(docs: DataFrame) -> DataFrame:
    """Distinct passages of every bucket (``key``) of equal blocks that has several, with
    its ``size``. Only hashes are shuffled, once; most passages share no block."""
    keys = F.array_distinct(F.filter(F.array(*BLOCKS), lambda key: key != 0))
    hashed = ", ".join(f"{name} long" for name in ("passage", *BLOCKS))
    keyed = docs.select("text").mapInArrow(_comparable, hashed).select(F.explode(keys).alias("key"), "passage")
    bucket = Window.partitionBy("key")
    ends = [end("passage").over(bucket).alias(name) for end, name in ((F.min, "least"), (F.max, "most"))]
    shared = keyed.select("key", "passage", *ends).where("least != most").select("key", "passage").distinct()
    return _written(shared.select("key", "passage", F.count(F.lit(1)).over(bucket).alias("size")))


def similar_passages(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between distinct passages that are nearly the same.

    ``texts`` has the normal forms of the passages in ``shared``. All passages of a bucket of
    equal blocks are compared with each other, but those of a large one in two steps: each
    first with the bucket's first and with those right before it in order of SimHash, then
    with all that this has not connected to it. So many copies with small changes take a
    few comparisons each, and no similar pair stays apart. Of connected passages, each has
    a link to the smallest.
    """
    allowed = f"cast(floor({1 - LEAST_SIMILARITY:.3f} * greatest(length(first), length(second))) as int)"
    # a part of a line that repeats only up to a point goes on with words of its own
    ends = " and ".join(f"{side}(first, {END_LETTERS}) = {side}(second, {END_LETTERS})" for side in ("left", "right"))
    similar = F.expr(
        f"((first_whole and second_whole) or ({ends})) and abs(length(first) - length(second)) <= {allowed}"
        f" and levenshtein(first, second, {allowed}) >= 0"
    )
    large = F.col("size") > NEIGHBOURS + 2
    ordered = Window.partitionBy("key").orderBy("one", "two", "passage")
    other = F.struct("passage", "one", "two", "normal", "whole")
    first = F.when(F.row_number().over(ordered) > NEIGHBOURS + 1, F.first(other).over(ordered))
    others = F.array(first, *(F.lag(other, n).over(ordered) for n in range(1, NEIGHBOURS + 1)))
    apart = sum(F.bit_count(F.col(half).bitwiseXOR(F.col(f"other.{half}"))) for half in ("one", "two"))
    pairs = (
        shared.join(texts, "passage").select("*", others.alias("others")).select("*", F.explode("others").alias("other"))
        .where(F.col("other").isNotNull() & (~large | (apart <= MOST_BITS)))
        .selectExpr(
            "passage as a", "normal as first", "whole as first_whole",
            "other.passage as b", "other.normal as second", "other.whole as second_whole",
        )
    )
    connected = connected_components(pairs.where(similar).select("a", "b"))

    tasks = F.ceil(F.col("size") / PASSAGES_PER_TASK).cast("int")
    rest = (
        shared.where(large).join(texts, "passage").join(connected.withColumnRenamed("node", "passage"), "passage", "left")
        .select("key", tasks.alias("tasks"), "passage", F.coalesce("component", "passage").alias("part"), "normal", "whole")
    )
    one = rest.select("key", F.pmod("passage", "tasks").cast("int").alias("task"), *rest.columns[2:])
    every = rest.select("key", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"), *rest.columns[2:])
    more = (
        one.toDF("key", "task", "a", "a_part", "first", "first_whole")
        .join(every.toDF("key", "task", "b", "b_part", "second", "second_whole"), ["key", "task"])
        .where((F.col("a") < F.col("b")) & (F.col("a_part") != F.col("b_part")) & similar)
        .select(F.col("a_part").alias("a"), F.col("b_part").alias("b"))
    )
    return connected.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(more.distinct())


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``at`` (from 0) of every passage occurrence that goes.

    The first occurrence of a group, by doc_id and place, stays. Rows that repeat a
    doc_id share their places, so equal ones keep the same passages.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    hashed = f"doc_id {kind}, at int, passage long"
    every = _written(docs.select("doc_id", "text").mapInArrow(_hashes, hashed))
    shared = shared_blocks(docs)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "at")
    distinct = every.groupBy("passage").agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("size"))
    compared = shared.select("passage").distinct().withColumn("compared", F.lit(True))
    distinct = _written(distinct.join(compared, "passage", "left").where("size > 1 or compared"))
    texts = _written(
        _with_places(docs.select("doc_id", "text"), distinct.where("compared").select("place.*"), "places", "inner")
        .select("text", "places")
        .mapInArrow(_normal_forms, "passage long, normal string, whole boolean, one long, two long")
        .groupBy("passage").agg(*(F.min(name).alias(name) for name in ("normal", "whole", "one", "two")))
    )
    parts = connected_components(similar_passages(shared, texts)).withColumnRenamed("node", "passage")
    heads = parts.select(F.col("component").alias("passage"), "component").distinct()
    grouped = distinct.join(parts.unionByName(heads), "passage", "left").where("size > 1 or component is not null")
    grouped = _written(grouped.select("passage", "place", "size", F.coalesce("component", "passage").alias("component")))
    stays = grouped.groupBy("component").agg(F.min("place").alias("stays"), F.count(F.lit(1)).alias("size"))
    repeated = _join_groups(grouped.select("component", "passage", F.col("size").alias("n")), _written(stays), "component")
    repeated = _written(repeated.select("passage", "stays", F.col("n").alias("size")))
    return (
        _join_groups(every.select("doc_id", "at", "passage"), repeated, "passage")
        .where(~place.eqNullSafe(F.col("stays"))).select("doc_id", "at")
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without their repeated passages, all columns kept.

    Texts without any stay as they are, null and empty ones included. A text that
    loses passages also loses line breaks at its end, and is empty when nothing
    else was in it. ``n_chars``, where there is one, follows the text.
    """
    return _with_places(docs, repeated_passages(docs), "gone", "left").mapInArrow(_without, docs.schema)


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table without repeated lines."""
    return drop_repeated_lines(spark.read.parquet(table_path(spark, root, "documents")))
