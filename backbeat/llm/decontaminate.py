"""Remove test-set passages from training documents.

A window is a run of consecutive words of a test item. Each window is filed
under its longest word, which is usually rare. Documents are scanned once, word
by word, against the broadcast table of those words, and a match counts only
when the whole window stands there. Everything runs as built-in expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backbeat.llm.url_reputation import UPPER
from backbeat.llm.arrays import unused_names
from backbeat.sources.tables import table_path

#: ASCII characters that separate words. They are listed one by one because Java
#: looks such a class up in a bitmap, several times faster than a class of ranges.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
#: Letters, digits and everything beyond ASCII.
WORD = f"[^{SEPARATORS}]+"
WINDOW_WORDS = 10
#: Windows broadcast at a time, about 100 MB; a larger test set is scanned in parts.
MAX_BROADCAST_WINDOWS = 400_000
#: Stands after the last word of every document; no word can equal it.
END = "\n"


def words(text: Column) -> Column:
    """The words of a whole text; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def test_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items: ``item_id``, ``window`` (its words),
    ``anchor`` (its longest word) and ``offset`` (the anchor's place, from 0).

    An item of fewer words, but not none, is a single window.
    """
    every = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = every.select("item_id", "words", F.explode(starts).alias("start")).select(
        F.col("item_id").cast("string").alias("item_id"),
        F.slice("words", F.col("start"), F.lit(size)).alias("window"),
    ).distinct()
    longest = F.array_max(F.transform("window", lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))
    return windows.withColumn("anchor", longest["w"]).withColumn(
        "offset", (F.array_position("window", F.col("anchor")) - 1).cast("int")
    )


def _found(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows (row, n_words, start, n, item_id) of every window that a text holds,
    and one row per text with null start for its end mark."""
    end = windows.sparkSession.createDataFrame(
        [(None, [END], END, 0)], "item_id string, window array<string>, anchor string, offset int"
    )
    scanned = texts.select("id", "row", "words", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("offset") + 1
    stands = (
        (start >= 1)
        & (F.get("words", start - 1) == F.get("window", F.lit(0)))
        & (F.slice("words", F.greatest(start, F.lit(1)), F.size("window")) == F.col("window"))
    )
    return scanned.join(
        F.broadcast(windows.unionByName(end)), (F.col("word") == F.col("anchor")) & stands
    ).select(
        "id",
        "row",
        F.when(F.col("word") == END, F.col("at")).alias("n_words"),
        F.when(F.col("word") != END, F.struct(start.alias("start"), F.size("window").alias("n"))).alias("span"),
        "item_id",
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``n_words``, ``hit`` (places of the words that
    lie in an occurrence of a window, from 1) and ``items`` (ids, as sorted
    strings, of the items with occurring windows).

    Null texts have no words. Rows that repeat an id are judged one by one. An
    empty benchmark hits nothing. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.concat(words(F.col(text_col)), F.array(F.lit(END))).alias("words"),
    )
    windows = test_windows(benchmark).checkpoint()
    parts = max(1, -(-windows.count() // MAX_BROADCAST_WINDOWS))
    found = None
    for part in range(parts):
        some = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part) if parts > 1 else windows
        more = _found(texts, some)
        found = more if found is None else found.unionByName(more)
    covered = F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["n"] - 1)
    )
    return (
        found.groupBy("id", "row")
        .agg(
            F.max("n_words").alias("n_words"),
            F.collect_set("span").alias("spans"),
            F.collect_set("item_id").alias("items"),
        )
        .select(
            F.col("id").alias(id_col),
            F.col("n_words").cast("long").alias("n_words"),
            F.array_distinct(F.flatten(covered)).alias("hit"),
            F.array_sort("items").alias("items"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any test-set passage, all columns kept.

    Rows with a null ``doc_id`` are kept only when no such row is contaminated.
    """
    (bad,) = unused_names(docs, "bad")
    found = find_contamination(docs, benchmark).where(F.size("hit") > 0).select(F.col("doc_id").alias(bad))
    return docs.join(found.distinct(), F.col("doc_id").eqNullSafe(F.col(bad)), "left_anti")


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with test-set passages cut out of their texts.

    Rows are matched to their hits by id and text; texts without hits, null
    ones included, stay as they are.
    """
    key, hit, pieces = unused_names(docs, "key", "hit", "pieces")
    own_key = F.struct("doc_id", F.sha2("text", 256).alias("sha"))
    hits = (
        find_contamination(docs.select(own_key.alias("doc_id"), "text"), benchmark)
        .where(F.size("hit") > 0)
        .select(F.col("doc_id").alias(key), F.col("hit").alias(hit))
        .dropDuplicates([key])
    )
    # each piece is a word with what stands before it; the last is the rest of the text
    split = F.regexp_extract_all("text", F.lit(f"[{SEPARATORS}]*[^{SEPARATORS}]*"), F.lit(0))
    stay = F.array_except(F.sequence(F.lit(1), F.size(pieces)), F.col(hit))
    cut = F.array_join(F.transform(stay, lambda i: F.get(pieces, i - 1)), "")
    return (
        docs.join(hits, own_key.eqNullSafe(F.col(key)), "left")
        .withColumn(pieces, F.when(F.col(hit).isNotNull(), split))
        .withColumn("text", F.when(F.col(hit).isNotNull(), cut).otherwise(F.col("text")))
        .select(*docs.columns)
    )


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of the whole ``documents`` table by ``benchmark``."""
    found = find_contamination(
        spark.read.parquet(table_path(spark, root, "documents")),
        spark.read.parquet(table_path(spark, root, "benchmark")),
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )
