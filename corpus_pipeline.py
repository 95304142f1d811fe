"""Five-stage pipeline that turns raw documents into a shuffled, tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory with the labels used to train the
toxicity and language filters. Each stage's output is materialized to the cluster's shared storage, so losing an
executor never causes an earlier stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit

from wellwarden.llm import command, language, mixing, queries, simhash, toxicity
from wellwarden.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

MAX_TOXICITY = 0.5
# Minimum score even for very short texts; longer texts need more. Unrelated profiles have cosine similarity 0 +/- 0.02.
MIN_LANGUAGE_SCORE = 0.04


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below ``MAX_TOXICITY``. Null texts, empty texts and duplicate rows are preserved."""
    scored_df = toxicity.score_toxicity(
        docs, queries.learn_dataset_lexicon(spark, sf_dir)
    )
    return scored_df.filter(col("score") < MAX_TOXICITY).select(DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match a language in the dataset, filling a null ``lang`` with the predicted language.

    The similarity threshold increases with text length and is calibrated on the dataset's own documents. Texts that
    are null or contain no letters are dropped. Duplicate rows are preserved.
    """
    prototypes = queries.learn_dataset_prototypes(spark, sf_dir)
    typical_scores = queries.learn_dataset_typical_scores(spark, sf_dir, prototypes)
    identified_df = language.identify_with_thresholds(docs, prototypes, typical_scores)
    matched_df = identified_df.filter(
        col("score") >= greatest("min_score", lit(MIN_LANGUAGE_SCORE))
    )
    return matched_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash group. Null and blank texts form a single group."""
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), max_distance=2, shingle_words=3
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size and preserving total bytes.

    A document appears once each time it is sampled and keeps its original ID. Null is treated as its own source.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return mixing.mix_sources(
        docs, mixing.source_rates(docs, temperature=2.0, epochs=1.0)
    ).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and add round-trip digests. A null text produces no token IDs."""
    return queries.round_trip(docs.select(DOCUMENT_COLUMNS))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents. Each stage ignores extra columns and accepts empty input."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    command.main([run])
