"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes a Spark session, the previous stage's output and the input table directory. All but the last
preserve their input columns. Null and empty texts pass every filter, identical rows count as near duplicates,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from ackledger.llm.bpe import encode_documents
from ackledger.llm.columns import named
from ackledger.llm.jaccard_join import drop_near_duplicates
from ackledger.llm.mixing import apply_mixture, plan_mixture
from ackledger.llm.parity_sketch import Similarity
from ackledger.llm.pseudonyms import pseudonymize
from ackledger.llm.queries import (
    SOURCE_WEIGHTS,
    get_pseudonym_key,
    train_toxicity_model,
    load_word_tokenizer,
)
from ackledger.llm.toxicity import drop_toxic
from ackledger.storage.scratch import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a grammar model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster linked by a Jaccard similarity of at least 80% on five-word shingles."""
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` for the modified texts."""
    pseudonymized = pseudonymize(docs, get_pseudonym_key(spark))
    n_chars = when(col("n_pseudonyms") > 0, length("text")).otherwise(col("n_chars"))
    return pseudonymized.withColumn("n_chars", n_chars).select(
        *map(named, docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target share of words, and shuffle them into shards."""
    return apply_mixture(docs, plan_mixture(docs, SOURCE_WEIGHTS)).select(
        *map(named, docs.columns)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document's text as token ids."""
    encoded = encode_documents(docs, load_word_tokenizer())
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared checkpoint directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
