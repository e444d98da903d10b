"""Jobs over a folder that holds the tables ``documents`` and ``pages``.

Each applies one operator with production settings to every row and returns
figures that can be compared between runs and engines.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqloop.llm import language, ngrams, personal_data
from dqloop.llm.byte_pairs import encoder
from dqloop.llm.clustering import clusters
from dqloop.llm.exact_dedup import duplicate_groups
from dqloop.llm.infilling import arrange, restore
from dqloop.llm.mixing import mix
from dqloop.llm.near_dedup import near_duplicate_groups
from dqloop.llm.quality import quality
from dqloop.llm.repeats import without_repeats
from dqloop.llm.sharding import build_directory, hash_bits, look_up
from dqloop.llm.url_filter import judge, labelled_urls, train
from dqloop.sources.storage import settled
from dqloop.sources.tables import read_table

#: Verdict, host and start of the path.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
RANKS_FILE = "byte_bpe_50k.tiktoken"


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", quality("text").alias("q")).select("doc_id", "q.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return duplicate_groups(read_table(spark, folder, "documents")).drop("row")


def byte_pair_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document, and digests of its token ids and of the text they decode to."""
    encoded = encoder(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE), with_ids=False)
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", encoded("text").alias("t")).select("doc_id", "t.n_tokens", "t.ids_sha256", "t.decoded_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document; shards hold at most 128 MiB of text."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.octet_length("text").alias("bytes"), hash_bits("doc_id").alias("bits"))
    docs = settled(docs, "hash-bits")
    return look_up(docs, build_directory(docs)).drop("bits")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mix(read_table(spark, folder, "documents")).drop("row")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page's url."""
    model = train(labelled_urls(spark))
    return judge(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES, model).drop("url")


def _fold(parts: int) -> Column:
    """Deals documents into folds by their id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that has not seen a quarter of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _fold(4) == 2)
    predicted = language.predictor(language.train(docs.where("NOT held_out")))
    return docs.select("doc_id", "held_out", predicted("text").alias("p")).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its group of near duplicates and whether it stays."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).drop("row")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    found = personal_data.find(read_table(spark, folder, "documents"))
    counts = [F.size(F.filter("base", _is(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.PATTERNS]
    base = F.sha2(personal_data.listing(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, personal_data.listing(F.concat("base", "more")).alias("spans"))


def _is(kind: str):
    return lambda span: span["kind"] == kind


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _fold(10) == 0)
    model = ngrams.train(docs.where("NOT held_out"))
    scored = docs.select("doc_id", "held_out", ngrams.scorer(model)("text").alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with 16 centroids moved three times."""
    return clusters(read_table(spark, folder, "embeddings"), "vec_id", "embedding")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 35 words or more that occur elsewhere too."""
    kept = without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and rearranged, with digests of the output and of the text restored from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", arrange("text", "doc_id").alias("a")).select("doc_id", "a.*")
    return docs.withColumn("restored_sha256", restore("output", "form")["sha256"]).drop("output")
