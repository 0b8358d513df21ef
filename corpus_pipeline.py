"""Convert a raw corpus to token shards: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
The data directory must contain the `documents`, `labels` and `benchmark` tables.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from glasshouse.llm.decontamination import drop_contaminated
from glasshouse.llm.jobs import (
    SOURCE_WEIGHTS,
    train_toxicity_model,
    read_documents,
    write_and_verify_tokens,
)
from glasshouse.llm.mixing import assign_cyclic_weights, mix_documents
from glasshouse.llm.near_duplicates import drop_near_duplicates
from glasshouse.llm.toxicity import drop_toxic
from glasshouse.scratch import materialize
from glasshouse.session import build_session
from glasshouse.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Null text is scored as empty; if there are no labels, all rows are kept."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID.

    Null and empty texts form a single cluster. Rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Rows with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times to match the source weights. Rows with no words are dropped."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards and return each row's position, length and checksum.

    Null text is treated as empty.
    """
    return write_and_verify_tokens(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each intermediate result as Parquet."""
    *transform_stages, (_, write_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a raw corpus into token shards.")
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="the folder in which to make the folder 'tokens'"
    )
    options = parser.parse_args()
    written = run(
        build_session("corpus pipeline"), options.data_dir, options.output_dir
    )
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
