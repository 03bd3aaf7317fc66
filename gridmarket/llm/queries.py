"""The corpus operators applied to the tables of a data folder.

Every function takes a Spark session and the folder, reads whole tables and
returns its operator's result for every row.
"""

from __future__ import annotations

import hashlib
import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.llm.bpe import encode_documents
from gridmarket.llm.contamination import find_benchmark_items
from gridmarket.llm.manifest import dataset_manifest, field, fold, leaf_digest
from gridmarket.llm.pseudonyms import pseudonymise_documents
from gridmarket.llm.quality_model import score_quality
from gridmarket.llm.quality_rules import judge_quality
from gridmarket.llm.repeats import remove_repeats
from gridmarket.llm.secret_scan import FORMATS, scan_secrets
from gridmarket.llm.sharding import shards_by_bytes
from gridmarket.llm.simhash import near_duplicate_groups
from gridmarket.llm.url_rules import UrlRule, judge_urls, page_links
from gridmarket.llm.vector_codes import compress_vectors

URL_RULES = (UrlRule("allow", "com/"), UrlRule("block", "example.com/en/"), UrlRule("allow", "www.example.com/en/"),
             UrlRule("block", "net/es/"), UrlRule("block", "net/fr/"))

# The setting that holds the secret key of pseudonyms; the default only suits trials.
PSEUDONYM_KEY, TRIAL_KEY = "spark.gridmarket.pseudonymKey", "trial key"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = _table(spark, data_dir, "pages")
    return judge_urls(pages, page_links(pages), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight contiguous shards of near equal bytes over all documents."""
    placed = shards_by_bytes(_table(spark, data_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and verdict of every document, with cutoffs certified on the labels."""
    return judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and whether anything was."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.xxhash64("text").alias("before"))
    changed = pseudonymise_documents(docs, spark.conf.get(PSEUDONYM_KEY, TRIAL_KEY))
    return changed.select("doc_id", "text", (F.xxhash64("text") != F.col("before")).alias("changed"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known formats, and all spans as kind:start:end."""
    found = scan_secrets(_table(spark, data_dir, "documents"))
    kinds = [f.kind for f in FORMATS]
    known = F.filter("spans", lambda s: s["rank"] < len(kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in kinds], F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def token_digests(encoded: DataFrame, *others: str) -> DataFrame:
    """Number of tokens and digests of the ids and the decoded text of encoded documents, then ``others``."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), *others)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded; the vocabulary lies in ``tokenizer_dir``, by default TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(encode_documents(_table(spark, data_dir, "documents"), tokenizer))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; 0.3 and above counts as good."""
    scores = score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a document that holds a benchmark item."""
    return find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many of them an earlier document already holds, and a digest of the rest."""
    kept = remove_repeats(_table(spark, data_dir, "documents"), words=13)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, run: total + run["end"] - run["start"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle leaf, roots and proof of every document, and whether tampered texts are found out.

    To try the proofs, a fifth of the documents (by the CRC-32 of their ids)
    are checked with their capital letters A-Z lower-cased.
    """
    docs = _table(spark, data_dir, "documents")
    before_text = [field(c) for c in ("doc_id", "source", "lang", "n_chars")]
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    changed = F.when(chosen, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    records = docs.withColumn("changed", changed).select(
        "source", F.col("doc_id").alias("id"), leaf_digest(*before_text, field("text")).alias("digest"),
        leaf_digest(*before_text, field("changed")).alias("seen"))
    siblings = F.flatten(F.transform("proof", lambda step: F.array(step["before"], step["after"])))
    proven = dataset_manifest(records).select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"), fold(F.col("seen"), F.col("proof")).alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable embedding, the error of its label, and a digest of the codebooks."""
    codes, books = compress_vectors(_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return codes.join(by_label, codes.label.eqNullSafe(by_label.of)).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
