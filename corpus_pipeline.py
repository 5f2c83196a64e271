"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``,
including extra columns of any name. Every stage processes texts of any length without truncation
and returns an empty result for empty input. Null sources are grouped as a single source. Rows with
a null ``doc_id`` are filtered and packed as usual, but are dropped in favour of a near duplicate
that has an id and are excluded from substring deduplication. Duplicate rows are processed
identically until the third stage deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterloom.llm.columns import unwrap_doc
from rasterloom.llm.line_dedup import drop_boilerplate_lines
from rasterloom.llm.packing import split_into_pieces, pack_pieces
from rasterloom.llm.quality import apply_quality_rules
from rasterloom.llm.queries import TOKENIZER_JSON, read_table, tokenizer_file
from rasterloom.llm.simhash import drop_near_duplicates
from rasterloom.llm.staging import StagedTable
from rasterloom.llm.suffix_dedup import remove_repeated_substrings
from rasterloom.llm.text_sql import has_word
from rasterloom.llm.vocabulary import Vocabulary


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return _restore_documents(
        apply_quality_rules(_wrap_original_row(docs)).where("kept")
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source. Drop a document only if this removes all its words."""
    cleaned_df = drop_boilerplate_lines(_wrap_original_row(docs))
    return _restore_documents(
        cleaned_df.where(f"n_removed_lines = 0 OR {has_word('text')}")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents. Drop a document only if it loses all its words."""
    cleaned_df = remove_repeated_substrings(_wrap_original_row(docs))
    return _restore_documents(
        cleaned_df.where(f"size(spans) = 0 OR {has_word('text')}")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its ``ids`` and position.

    A null text is encoded as a single end token.
    """
    pieces = split_into_pieces(
        docs, Vocabulary.from_tokenizer_json(tokenizer_file(TOKENIZER_JSON))
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces no pieces.

    Each stage's output is checkpointed as Parquet in the shared directory and read back by the
    next stage, so losing an executor recomputes at most part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in STAGES:
        staged_table = StagedTable(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.drop()
        docs = staged_table.rows
        previous_table = staged_table
    return docs


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original row in a struct to avoid name collisions."""
    return docs.selectExpr("doc_id", "source", "text", "struct(*) AS doc")


def _restore_documents(cleaned_df: DataFrame) -> DataFrame:
    """Restore the original rows with the cleaned ``text`` and a recomputed ``n_chars``."""
    return unwrap_doc(cleaned_df, text="text", n_chars="bigint(length(text))")
