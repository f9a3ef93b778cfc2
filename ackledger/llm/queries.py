"""Named queries that apply each corpus operator, with its production settings, to a folder of input tables."""

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from ackledger.llm.arrays import flatten_lists
from ackledger.llm.bpe import WordTokenizer, encode_documents, load_tokenizer
from ackledger.llm.columns import text_or_empty
from ackledger.llm.jaccard_join import with_components
from ackledger.llm.line_quality import QUALITY_METRICS, evaluate_quality
from ackledger.llm.mixing import plan_mixture, round_robin_weights
from ackledger.llm.neighbours import budget_for_recall, build_index, search
from ackledger.llm.pages.extraction import extract_main_text
from ackledger.llm.parity_sketch import Similarity
from ackledger.llm.pseudonyms import pseudonymize
from ackledger.llm.repeated_passages import remove_repeated_passages
from ackledger.llm.sharding import assign_shards
from ackledger.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)

SOURCE_WEIGHTS = round_robin_weights([5, 2, 1])

PSEUDONYM_KEY_SETTING = "spark.ackledger.pseudonymSecret"
_INSECURE_DEFAULT_KEY = "a public key for trial runs"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from the session config. The default is publicly known, so anyone can reverse its pseudonyms."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, _INSECURE_DEFAULT_KEY)


def load_word_tokenizer(tokenizer_dir: str | None = None) -> WordTokenizer:
    """Load the end-of-word BPE tokenizer from ``tokenizer_dir``, or else from ``$TOKENIZER_DIR``."""
    return load_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are excluded from training. False if null."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    train_labels_df = read_table(spark, folder, "labels").where(~is_held_out())
    return fit_toxicity(read_table(spark, folder, "documents"), train_labels_df)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates into connected components at 90% or higher Jaccard similarity on three-word shingles."""
    components_df = with_components(
        read_table(spark, folder, "documents"), Similarity(words=3, percent=90)
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, removed boilerplate counts, and whether enough remains to keep it."""
    quality_df = evaluate_quality(read_table(spark, folder, "documents"))
    return quality_df.select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_chars",
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is in duplicate passages of at least 400 bytes, with a digest of the rest."""
    cleaned_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_bytes=400
    )
    n_bytes = octet_length(text_or_empty("text")).cast("long")
    return cleaned_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    scored_df = score_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    predicted = (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        predicted,
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_word_tokenizer()

    @arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def compute_digests(id_lists: pa.Array) -> pa.Array:
        rows = []
        for batch in pa.table({"ids": id_lists}).to_batches(256):
            flat_ids, lengths = flatten_lists(batch["ids"])
            decoded = (
                tokenizer.decode(batch["ids"])
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            for token_ids, text in zip(
                np.split(flat_ids.astype("<u4"), np.cumsum(lengths)), decoded
            ):
                rows.append(
                    (
                        len(token_ids),
                        hashlib.sha256(token_ids).hexdigest(),
                        hashlib.sha256(text).hexdigest(),
                    )
                )
        return pa.array(
            rows,
            pa.struct(
                {
                    "n_tokens": "int64",
                    "ids_sha256": "string",
                    "decoded_sha256": "string",
                }
            ),
        )

    encoded_df = encode_documents(read_table(spark, folder, "documents"), tokenizer)
    return encoded_df.select(
        "doc_id", compute_digests("token_ids").alias("digests")
    ).select("doc_id", "digests.*")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms."""
    pseudonymized_df = pseudonymize(
        read_table(spark, folder, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized_df.select("doc_id", "text", "n_pseudonyms")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and target shards for a mixture the same size as the corpus."""
    plan = plan_mixture(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    join_keys = ["source_no", "row_no"]
    sampled_df = plan.draws.groupBy(*join_keys).agg(
        F.sum("size").alias("taken"), sort_array(collect_list("shard")).alias("shards")
    )
    n_sampled = coalesce("taken", lit(0))
    shards = concat_ws(",", col("shards").cast("array<string>"))
    return (
        plan.documents.join(sampled_df, join_keys, "left")
        .join(plan.sources, "source_no")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            n_sampled.alias("taken"),
            "source",
            shards.alias("shards"),
        )
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards whose row counts differ by at most one."""
    text_bytes = text_or_empty("text").cast("binary")
    docs_df = read_table(spark, folder, "documents").withColumns(
        {
            "size": octet_length(text_bytes).cast("long") + 1,
            "text_crc32": crc32(text_bytes),
        }
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs_df, 16).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every embedding whose id is a multiple of 20."""
    vectors_df = read_table(spark, folder, "embeddings")
    index = build_index(vectors_df)
    queries_df = vectors_df.where(col("vec_id") % 20 == 0)
    return search(
        index, queries_df, k=20, budget=budget_for_recall(index, queries_df, k=20)
    )
