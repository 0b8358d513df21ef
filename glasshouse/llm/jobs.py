"""Job entry points that run the operators on a data directory with production settings.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding). Each job reads only the tables that it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.llm.classifiers import TextModel, score_text
from glasshouse.llm.decontamination import PhraseIndex, measure_contamination
from glasshouse.llm.inner_products import top_inner_products
from glasshouse.llm.license_templates import LICENSE_NAME_PHRASES, LICENSE_NOTICES
from glasshouse.llm.licenses import scan_licenses
from glasshouse.llm.line_dedup import drop_duplicate_lines
from glasshouse.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from glasshouse.llm.near_duplicates import cluster_near_duplicates
from glasshouse.llm.quality import fit_quality_model
from glasshouse.llm.token_shards import read_token_shards, write_token_shards
from glasshouse.llm.toxicity import ToxicityModel, fit_toxicity_model
from glasshouse.scratch import new_scratch_path, materialize
from glasshouse.sources.tables import on_all_cores, read_table

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"

# Spark reads a file up to this size in a single task.
_MAX_UNSPLIT_BYTES = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_all_cores(read_table(spark, data_dir, "documents"), _MAX_UNSPLIT_BYTES)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates for deduplication, labeling each document with its cluster's lowest id."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for each embedding whose id is a multiple of 100, excluding itself.

    Components are first rounded down to multiples of 1/1024, so that scores are exact on any machine.
    """

    def to_fixed_point(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(component.cast("double") * 1024)
        )

    vectors_df = read_table(spark, data_dir, "embeddings")
    vectors_df = vectors_df.select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("vector")
    )
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % 100 == 0), vectors_df, k=10
    )


def tokenized_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token shards, then read back each document's offset, token count and checksum."""
    return write_and_verify_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def write_and_verify_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write shards to `tokens` under `output_dir`, then read back doc_id, start, n_tokens and ids_crc32.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    spark = documents.sparkSession
    shards_dir = f"{output_dir or new_scratch_path(spark, 'output')}/tokens"
    write_token_shards(
        documents,
        shards_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    tokens_df = read_token_shards(spark, shards_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A third of the ids are held out of training for evaluation."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    return _score_documents(
        documents,
        fit_quality_model(
            documents, _read_training_labels(spark, data_dir, "quality", held_out)
        ),
        held_out,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A fifth of the ids are held out of training for evaluation."""
    documents = read_documents(spark, data_dir)
    return _score_documents(
        documents, train_toxicity_model(documents, data_dir), _in_fold(0, of=5)
    )


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in `data_dir`, excluding the held-out fold."""
    return fit_toxicity_model(
        documents,
        _read_training_labels(
            documents.sparkSession, data_dir, "toxic", _in_fold(0, of=5)
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap and flag those too contaminated to train on."""
    index = PhraseIndex.build(read_documents(spark, data_dir))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document.

    The base columns count only exact matches of license name phrases. `labels` also includes notices
    and fuzzy matches, and `score` is the coverage of the best match.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    scanned_df = scan_licenses(
        read_documents(spark, data_dir), (*LICENSE_NAME_PHRASES, *LICENSE_NOTICES)
    )
    base_matches = F.filter(
        "matches",
        lambda match: (match["template"] < len(LICENSE_NAME_PHRASES))
        & (match["coverage"] == 1),
    )
    return scanned_df.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels(F.col("base")).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, exactly or within an edit distance of three."""
    return drop_duplicate_lines(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted source mix 1.5 times the corpus size."""
    sizes_df = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    mix_df = mix_sources(
        sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS), F.col("size")
    )
    return mix_df.select(
        "document.doc_id", "size", "source_size", "target", "taken", "document.source"
    )


JOBS = (
    toxicity_scores,
    quality_scores,
    license_labels,
    duplicate_classes,
    deduplicated_lines,
    benchmark_overlap,
    nearest_embeddings,
    source_mix,
    tokenized_corpus,
)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _score_documents(
    documents: DataFrame, model: TextModel, held_out: Column
) -> DataFrame:
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), score_text(model).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
