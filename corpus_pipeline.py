"""The steps that turn raw documents into token ids for training.

Each step reads the documents that the step before it kept. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridmarket.llm.bpe import encode_documents
from gridmarket.llm.common import Scratch
from gridmarket.llm.contamination import drop_contaminated
from gridmarket.llm.pseudonyms import pseudonymise_documents
from gridmarket.llm.quality_rules import keep_good_documents
from gridmarket.llm.queries import PSEUDONYM_KEY, TRIAL_KEY, token_digests
from gridmarket.llm.simhash import drop_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the cutoffs certified on the labels."""
    return keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return pseudonymise_documents(docs, spark.conf.get(PSEUDONYM_KEY, TRIAL_KEY), length_column="n_chars")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with their number and digests."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_documents(docs, tokenizer)
    return token_digests(encoded, "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("benchmark leaks", drop_leaks),
    ("personal data", hide_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents of a data folder, writing what each one keeps."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (name, step) in enumerate(STAGES):
        docs = scratch.keep(step(spark, docs, sf_dir), name.replace(" ", "-"))
        if i:
            scratch.drop(STAGES[i - 1][0].replace(" ", "-"))
    return docs
