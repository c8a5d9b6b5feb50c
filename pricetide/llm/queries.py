"""Each corpus operator over a folder of tables, as ``(spark, folder)`` functions."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.common import broadcast_narrow, staged
from pricetide.llm.decontaminate import find_contamination
from pricetide.llm.exact_duplicates import exact_duplicates
from pricetide.llm.language import identify_language, learn_pieces, read_vocabulary
from pricetide.llm.line_templates import drop_recurring_lines
from pricetide.llm.mixing import mix_sources
from pricetide.llm.near_duplicates import near_duplicate_classes
from pricetide.llm.packing import pack_tokens
from pricetide.llm.repeated_passages import drop_repeated_passages
from pricetide.llm.tokens import count_tokens, token_count
from pricetide.llm.toxicity import ToxicityChain, fit_toxicity_chain
from pricetide.llm.url_rules import judge_urls
from pricetide.llm.vector_codes import encode_vectors

MIX_LEVELS = ["domain", "lang", "source"]
# Twice the share for one domain and for English; all other nodes count alike.
MIX_WEIGHTS = {"domain": {"0": 2.0}, "lang": {"en": 2.0}}
TOXICITY_CATEGORIES = ["low_quality", "toxic"]
TOXIC_FROM = 0.5

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_domain(documents: DataFrame) -> DataFrame:
    """Adds ``domain``: sources fall into four domains by name, as the table names none."""
    return documents.withColumn("domain", F.pmod(F.crc32("source"), F.lit(4)).cast("string"))


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityChain:
    """The chain learnt from the labelled documents of the folder."""
    labels = _table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    labelled = _table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(labels) if labels.count() <= 1_000_000 else labels, "doc_id")
    return fit_toxicity_chain(labelled, TOXICITY_CATEGORIES)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mixture with the corpus's own token count,
    one row for each epoch in which a document is used."""
    count = token_count(spark, tokenizer_file("byte_bpe_50k.json"), F.col("text"))
    documents = staged(_table(spark, folder, "documents").select("doc_id", "lang", "source", count.alias("n_tokens")))
    return mix_sources(with_domain(documents), MIX_LEVELS, MIX_WEIGHTS, tokens=F.col("n_tokens")).drop("n_tokens")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicate_classes(_table(spark, folder, "documents")).drop("_k1", "_k2")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the equal one that stays and the number of copies."""
    return exact_duplicates(spark, f"{folder}/documents.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats ten-word passages of the benchmark."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus as packed rows of 2048 token ids."""
    return pack_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from two thirds of the documents."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = learn_pieces(documents.where(~held_out), read_vocabulary(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    return identify_language(documents, model, {"doc_id": F.col("doc_id"), "held_out": held_out})


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of low quality and toxicity for each document."""
    scores = toxicity_model(spark, folder).probabilities(F.col("text"))
    scored = _table(spark, folder, "documents").select("doc_id", scores.alias("p"))
    return scored.select("doc_id", F.col("p.low_quality").alias("p_low_quality"), F.col("p.toxic").alias("p_toxic"),
                         (F.col("p.toxic") >= TOXIC_FROM).alias("toxic"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words that repeat
    anywhere, and a digest of the others."""
    kept = drop_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's codes as text, its error, that of all vectors with its
    label, and a digest of the codebooks."""
    coded, books = encode_vectors(_table(spark, folder, "embeddings"))
    coded = staged(coded)
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    labels = staged(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    return coded.join(broadcast_narrow(labels), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
