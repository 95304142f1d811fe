"""Named corpus queries. Each is called as ``query(spark, data_dir)`` and runs one operator over a full table.

The dataset directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic)
and ``embeddings`` (vec_id, embedding, label) as Parquet. Models are trained on all but one fold of the documents,
which is flagged ``held_out`` for evaluation.
"""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
)

from wellwarden.llm import (
    bpe,
    embeddings,
    language,
    mixing,
    quality,
    sharding,
    simhash,
    toxicity,
)
from wellwarden.llm.tasks import encode_utf8

DEFAULT_TOKENIZER = "word_bpe_49k.json"


@dataclass(frozen=True)
class Fold:
    """A holdout fold: documents where the CRC-32 of the id as a string, modulo ``folds``, equals ``remainder``."""

    remainder: int
    folds: int

    def held_out(self) -> Column:
        """Return a boolean column that is true for documents in this fold."""
        return (
            crc32(col("doc_id").cast("string")) % self.folds == self.remainder
        ).alias("held_out")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the training split: all rows outside this fold."""
        return df.filter(~self.held_out())


TOXICITY_FOLD = Fold(0, 5)
LANGUAGE_FOLD = Fold(0, 5)
QUALITY_FOLD = Fold(1, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def learn_dataset_lexicon(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Learn a toxicity lexicon from the dataset's training labels."""
    labels = TOXICITY_FOLD.others(read_table(spark, data_dir, "labels"))
    return toxicity.learn_insults(read_table(spark, data_dir, "documents"), labels)


def learn_dataset_prototypes(spark: SparkSession, data_dir: str) -> language.Prototypes:
    """Learn a prototype for each language label in the dataset's training documents."""
    return language.learn_prototypes(
        LANGUAGE_FOLD.others(read_table(spark, data_dir, "documents"))
    )


def learn_dataset_typical_scores(
    spark: SparkSession, data_dir: str, prototypes: language.Prototypes
) -> dict:
    """Learn typical cosine similarities by language and size, on the same split as ``learn_dataset_prototypes``."""
    return language.learn_typical_scores(
        LANGUAGE_FOLD.others(read_table(spark, data_dir, "documents")), prototypes
    )


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Replace the text with ``token_ids``, ``n_tokens``, and SHA-256 digests of the ids and the decoded text.

    The tokenizer defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256),
        "decoded_sha256": sha2("decoded_text", 256),
    }
    return (
        bpe.round_trip(docs, tokenizer_file).withColumns(digests).drop("decoded_text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the number of clauses matched by the grammar."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), learn_dataset_lexicon(spark, data_dir)
    )
    return scored.select(
        *_prediction_columns(TOXICITY_FOLD), size("clauses").alias("n_clauses")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more were added. Null text is treated as empty."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(encode_utf8("text")).cast("long") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(docs, shards)
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key(col("doc_id"), shards + 1)
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.98
) -> DataFrame:
    """Return each vector's matches and near-duplicate group among vectors with the same label."""
    return embeddings.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine, within="label"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its cosine similarity to that language's prototype."""
    docs = language.identify_language(
        read_table(spark, data_dir, "documents"),
        learn_dataset_prototypes(spark, data_dir),
    )
    return docs.select("doc_id", LANGUAGE_FOLD.held_out(), "lang_pred", "score")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = round_trip(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        tokenizer_file,
    )
    return docs.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def simhash_duplicates(
    spark: SparkSession, data_dir: str, max_distance: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Return each document's SimHash in hex and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), max_distance, shingle_words
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and the estimated class prior. Training uses no negative labels."""
    docs = read_table(spark, data_dir, "documents")
    trusted = QUALITY_FOLD.others(read_table(spark, data_dir, "labels")).filter(
        col("quality") == 1
    )
    model = quality.train_quality_model(QUALITY_FOLD.others(docs), trusted)
    return quality.score_quality(docs, model).select(
        *_prediction_columns(QUALITY_FOLD), lit(model.prior).alias("class_prior")
    )


def source_mix(
    spark: SparkSession, data_dir: str, temperature: float = 2.0, epochs: float = 1.0
) -> DataFrame:
    """Resample and shuffle the documents, by default weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.source_rates(docs, temperature=temperature, epochs=epochs)
    )


def _prediction_columns(fold: Fold) -> list[Column]:
    return [
        col("doc_id"),
        fold.held_out(),
        col("score"),
        (col("score") >= 0.5).cast("int").alias("predicted"),
    ]
