"""The corpus pipeline: from ``documents`` to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``, works
on all that the step before kept and returns a DataFrame; all but the last
return the columns of ``documents``. ``run`` writes each result as Parquet in
the shared work folder and reads it again, so a lost executor never sends the
run back further than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.common import broadcast_narrow, staged, text_keys
from pricetide.llm.decontaminate import find_contamination
from pricetide.llm.mixing import mix_sources
from pricetide.llm.near_duplicates import near_duplicate_classes
from pricetide.llm.packing import pack_tokens
from pricetide.llm.queries import MIX_LEVELS, MIX_WEIGHTS, TOXIC_FROM, tokenizer_file, toxicity_model, with_domain
from pricetide.llm.tokens import token_count
from pricetide.session import work_dir


_KEY = ["_id", "_k1", "_k2"]


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds hashes that identify a row's id (``_id``) and text (``_k1, _k2``)."""
    return docs.withColumns(dict(zip(_KEY, (F.xxhash64("doc_id"), *text_keys(F.col("text"))))))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    model = toxicity_model(spark, sf_dir)
    return docs.where(model.probabilities(F.col("text"))["toxic"] < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, also if its row repeats."""
    rows = near_duplicate_classes(docs).select(F.xxhash64("doc_id").alias("_id"), "_k1", "_k2", "kept")
    leave = staged(rows.where("not kept").groupBy(*_KEY).agg(F.count(F.lit(1)).alias("n")))
    repeated = staged(leave.join(rows.where("kept"), _KEY, "left_semi").select(*_KEY))
    kept = _keyed(docs).join(broadcast_narrow(leave), _KEY, "left_anti")
    if not repeated.isEmpty():
        kept = kept.union(_keyed(docs).join(broadcast_narrow(repeated), _KEY, "left_semi").dropDuplicates(_KEY))
    return kept.drop(*_KEY)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten-word passage with the benchmark."""
    texts = docs.select(F.struct(*text_keys(F.col("text"))).alias("key"), "text")
    found = find_contamination(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="key")
    hit = staged(found.where("contaminated").select("key.*").distinct())
    return _keyed(docs).join(broadcast_narrow(hit), ["_k1", "_k2"], "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents by the target weights, a document once for each epoch that uses it."""
    count = token_count(spark, tokenizer_file("byte_bpe_50k.json"), F.col("text"))
    counted = staged(docs.withColumn("_n_tokens", count))
    return mix_sources(with_domain(counted), MIX_LEVELS, MIX_WEIGHTS, tokens=F.col("_n_tokens")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token-id sequences."""
    return pack_tokens(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed sequences."""
    folder, docs = work_dir(spark, "corpus-pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
