"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages but the last only filter rows, preserving any extra columns. Empty input produces empty
output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.jaccard import drop_near_duplicates
from starloom.llm.language import drop_unidentified, fit_language_model
from starloom.llm.queries import packing_layout, read_table
from starloom.llm.workspace import run_materialized_steps


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or aren't mostly in one of the corpus's labeled languages.

    A document can be kept without a label or id of its own. Duplicate rows are all kept or all dropped.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, including null and empty texts, keeping the largest id. Null ids sort lowest."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null ids sort highest.

    Texts without words never match and are kept, though identical rows are still deduplicated.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's chunks to positions in the training sequences. Null text is treated as empty."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_similar_texts),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet for the next stage."""
    steps = [
        (name, lambda docs, stage_fn=stage_fn: stage_fn(spark, docs, sf_dir))
        for name, stage_fn in STAGES
    ]
    return run_materialized_steps(read_table(spark, sf_dir, "documents"), steps)
