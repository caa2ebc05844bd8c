"""The corpus operators as queries over a data folder's tables.

Each function reads whole tables from ``data_dir``, applies one operator with
its production settings and returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (byte_bpe, chat_views, decontamination, embedding_dedup, language_id, language_model, near_duplicates,
                          quality, sharding, source_mixing, substring_dedup, target_resampling, token_alignment)
from tidepool.session import new_work_dir
from tidepool.sources.tables import materialize, read_table


def _remainder(n: int):
    """The documents' hold-out number: crc32 of the id as text, modulo n."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def _sha256(text):
    return F.sha2(text.cast("binary"), 256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, with the place of each in its shard."""
    docs = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), 16)
    return docs.select("doc_id", "size", F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
                       F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses because an earlier document has the same 13 words in a row."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256"))


def default_rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    rank_file = rank_file or default_rank_file()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = materialize(byte_bpe.encode(docs, rank_file).drop("text"), new_work_dir(spark, "document-tokens"))
    both = byte_bpe.decode(tokens, rank_file)
    return both.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                       _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        _sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def conversation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as each of its participants would speak it, with what to learn."""
    return chat_views.perspectives(read_table(spark, data_dir, "conversations"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior quality of every document, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    found = quality.classify(docs, read_table(spark, data_dir, "labels"), keep_text=False)
    return found.select("doc_id", "evidence", "site_rate", "section_rate", "quality", (F.col("quality") >= 0.5).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document, with its links and whether it stands for the class."""
    found = near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding, whatever its label."""
    return embedding_dedup.link_near_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")).select(
        "vec_id", "n_links", "component_id", "kept")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under the word model and the bit model, learned from the others."""
    held_out = F.coalesce(_remainder(7) == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return language_model.score(docs, docs.where("NOT held_out"))


def document_token_links(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary align in every document, and how common its links are."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    found = token_alignment.align(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                  os.path.join(folder, "piece_bpe_32k.model"),
                                  keep=lambda groups: F.when(groups == "", "").otherwise(_sha256(groups)))
    return found.withColumnRenamed("groups", "groups_sha256")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by how much their words and word runs are those of the benchmark texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weighed = materialize(target_resampling.weigh(docs, read_table(spark, data_dir, "benchmark")).drop("text"),
                          new_work_dir(spark, "target-weights"))
    return target_resampling.draw(weighed, 5).select("doc_id", "n_features", "weight", "score", "rank")


def documents_mixed_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that is half as large again as the corpus, its sources weighing 3, 1 and 2."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    packed = materialize(source_mixing.pack(docs, (3, 1, 2), 1.5).drop("text"), new_work_dir(spark, "packed-documents"))
    taken = source_mixing.mix(packed).groupBy("source", "first_word").agg(F.sum("n_words").alias("taken"))
    taken = taken.select(F.col("source").alias("_source"), F.col("first_word").alias("_word"), "taken")
    # A source's word belongs to one document; those without words share their place with the next.
    place = F.when(F.col("size") > 0, F.col("first_word"))
    return packed.join(taken, F.col("source").eqNullSafe(F.col("_source")) & (place == F.col("_word")), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
