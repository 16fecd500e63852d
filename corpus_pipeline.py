"""From raw documents to training shards: ``python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.

The data folder holds ``documents.parquet`` and ``benchmark.parquet``. Each stage works on what the one before it
kept. Extra columns pass through all stages, and an empty table gives an empty result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from rideshed.llm import queries
from rideshed.llm.decontamination import drop_contaminated
from rideshed.llm.language import drop_rejected, fit_language_model
from rideshed.llm.mixing import cycle_weights, plan_mix
from rideshed.llm.sharding import assign_shards, write_shards
from rideshed.llm.simhash import drop_near_duplicates
from rideshed.session import create_session, make_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang``.

    Rows are classified by text alone, so ``lang`` and the id may be null. Duplicate rows are preserved.
    """
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates. Texts without words form a single cluster.

    From this stage on, rows with a null id are dropped and duplicate ids resolve to the text that sorts last.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark"), queries.BENCHMARK_WINDOW
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target share. Texts without words are dropped."""
    return plan_mix(
        docs, cycle_weights(docs, queries.SOURCE_WEIGHTS), max_epochs=queries.MAX_EPOCHS
    ).sample()


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row, including duplicates, overwriting those columns if present."""
    return assign_shards(docs, queries.N_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each result to shared storage so that it survives executor loss."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = make_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_folder")
    parser.add_argument("output_folder", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(create_session(), args.data_folder), args.output_folder)


if __name__ == "__main__":
    main()
