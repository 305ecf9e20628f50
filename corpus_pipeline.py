"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All but the last only filter rows and preserve every column.
Stages accept nulls in any column and duplicate rows, and return empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.decontamination import drop_contaminated
from touchline.llm.jaccard_join import drop_near_duplicates
from touchline.llm.language import filter_known_languages, fit_language_profiles
from touchline.llm.packing import pack_documents
from touchline.llm.quality_rules import filter_by_rules
from touchline.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILENAME
from touchline.llm.tables import read_table
from touchline.llm.tokenizer import resolve_tokenizer_path
from touchline.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language found in ``lang``.

    Rows are not filtered on their own ``lang`` value, so unlabeled rows can be retained.
    """
    return filter_known_languages(docs, fit_language_profiles(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules. Null and empty texts count as too short; there is no max length."""
    return filter_by_rules(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the corpus's ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 4,096-token sequences and return one row per document segment."""
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID
    )


STAGES = [
    ("language", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
