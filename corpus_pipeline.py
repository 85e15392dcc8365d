"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept, does one job on all of
them and returns a DataFrame; :func:`run` writes every stage's result as Parquet
and reads it for the next, so a lost executor or a stopped run costs one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervault.llm.decontamination import drop_contaminated
from ordervault.llm.near_duplicates import drop_near_duplicates
from ordervault.llm.packing import pack_documents
from ordervault.llm.personal_data import redact_personal_data
from ordervault.llm.repetition import drop_repetitive
from ordervault.llm.staging import documents, staged
from ordervault.llm.token_ids import tokenizer_path

#: The session's setting for the bytes of rows that travel to a Python worker together, and its value here. By default up
#: to 10,000 whole texts do, and both the executor and the worker hold them more than once.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4_000_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Let texts travel in small batches from this stage on, unless the session has a setting of its own."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_SETTING, None) is None:
            spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves."""
    return drop_repetitive(docs)


@in_small_batches
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, which share four fifths of their shingles or more."""
    return drop_near_duplicates(docs, percent=80)


@in_small_batches
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without an item of the folder's benchmark table."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@in_small_batches
def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data and credentials replaced by their kind."""
    redacted = redact_personal_data(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents' pieces, with their places in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2, max_tokens=1024)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the document table of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
