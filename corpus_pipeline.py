"""From crawled documents to token ids, in stages that can be run one by one.

Each stage takes (spark, docs, root), works on all documents that the stage before
it kept and returns those that it keeps, with the columns of ``documents``; the last
returns token ids. ``root`` holds the tables ``labels`` and ``benchmark``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backbeat.llm import bpe_lexicon, decontaminate, fuzzy_lines, jaccard_join, quality_model
from backbeat.sources.fs import new_scratch_dir
from backbeat.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely bad than good."""
    labels = spark.read.parquet(table_path(spark, root, "labels"))
    model = quality_model.train(docs, quality_model.quality_labels(labels))
    return quality_model.keep_good(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut repeated lines; documents without any text left go."""
    return fuzzy_lines.drop_repeated_lines(docs).where(F.length("text") > 0)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(spark, root, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return bpe_lexicon.encode(docs, bpe_lexicon.tokenizer_file())


STAGES = [
    ("quality", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_test_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``. Each result is
    written to the shared checkpoint folder and read again by the next stage."""
    docs = spark.read.parquet(table_path(spark, root, "documents"))
    folder = new_scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
