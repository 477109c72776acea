"""From raw documents to token ids for training: five stages, each of which works on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_passages
from quarry.llm.languages import identify_languages, learn_languages
from quarry.llm.mixing import mix_sources, tempered_weights
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.tokens import token_ids_of
from quarry.workspace import new_run_dir, table_path

#: The part of a text's letter sequences that its language must know; clean text has over nine tenths.
LEAST_LANGUAGE = 0.5
#: Where a row lies in the Parquet files it is read from.
FILE_ORDER = ("_metadata.file_name", "_metadata.row_index")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in one of the languages that ``lang`` names; null and wordless texts go.

    A text with a single letter is too short to tell its language and stays.
    """
    names = docs.columns
    found = identify_languages(docs, learn_languages(docs))
    one_letter = F.length(F.regexp_replace("text", r"\P{L}+", "")) == 1
    return found.where((F.col("lang_pred") != "und") & ((F.col("lang_score") >= LEAST_LANGUAGE) | one_letter)).select(*names)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no passage of the ``benchmark`` table."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return find_passages(docs, benchmark).where("size(passages) = 0").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix sources by tempered weights: documents of small sources occur again in later epochs.

    Rows come in the order of the mix, so that files written from them hold it, one file after another.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mix = mix_sources(docs, tempered_weights(docs))
    return mix.repartitionByRange(parts, "position").sortWithinPartitions("position").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write all texts as token ids, in the order of the files that ``docs`` is read from, and list where each document lies."""
    return token_ids_of(spark, docs, order=FILE_ORDER)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    root = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
