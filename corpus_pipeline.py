"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept. Its result is written
as Parquet and read again, so that no stage depends on the plan of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import byte_bpe, decontamination, near_duplicates, quality, substring_dedup
from tidepool.llm.queries import default_rank_file
from tidepool.session import new_work_dir
from tidepool.sources.tables import materialize, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose posterior quality is at least one half, by the labels in ``sf_dir``."""
    return quality.classify(docs, read_table(spark, sf_dir, "labels")).where("quality >= 0.5").select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: the first one. A class is one of texts; ids may repeat."""
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), new_work_dir(spark, "numbered-documents"))
    others = near_duplicates.near_duplicate_classes(rows, "_row").where("NOT kept").select(F.col("id").alias("_row"))
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 13 or more words that an earlier one has; a document with nothing left goes.

    Texts that lose nothing keep their white space.
    """
    found = substring_dedup.remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages."""
    return decontamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("NOT contaminated").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return byte_bpe.encode(docs, default_rank_file())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("substring dedup", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_work_dir(spark, name.replace(" ", "-")))
    return docs
