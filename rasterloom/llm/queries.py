"""Queries that run each operator with default parameters on a full Parquet table in a folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Large
outputs are reported as digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterloom.llm.bpe import decode_ids, encode_texts
from rasterloom.llm.chat import rotate_perspectives
from rasterloom.llm.html_extraction import extract_main_text
from rasterloom.llm.kneser_ney import score_texts, train_model
from rasterloom.llm.line_dedup import drop_boilerplate_lines
from rasterloom.llm.packing import split_into_pieces, pack_pieces
from rasterloom.llm.pivot_index import build_index, quantise
from rasterloom.llm.quality import apply_quality_rules
from rasterloom.llm.simhash import find_near_duplicates
from rasterloom.llm.suffix_dedup import remove_repeated_substrings
from rasterloom.llm.vector_search import search
from rasterloom.llm.vocabulary import Vocabulary

TOKENIZER_JSON = "byte_bpe_50k.json"
TOKENIZER_RANKS = "byte_bpe_50k.tiktoken"


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document; return counts and a digest."""
    return remove_repeated_substrings(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs).drop("text", "source")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed 1,024-token training sequences."""
    vocabulary = Vocabulary.from_tokenizer_json(tokenizer_file(TOKENIZER_JSON))
    pieces = split_into_pieces(read_table(spark, folder, "documents"), vocabulary)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    components = find_near_duplicates(read_table(spark, folder, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 matches for every twentieth vector, excluding self-matches."""
    vectors = quantise(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding", scale=64
    )
    return search(
        build_index(vectors), vectors.where("id % 20 = 0"), k=20, skip_own_id=True
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation from each participant's perspective, with its loss mask."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = Vocabulary.from_rank_file(tokenizer_file(TOKENIZER_RANKS))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode_ids(
        encode_texts(docs, vocabulary).drop("offsets"), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on a 90% split of the documents."""
    docs = read_table(spark, folder, "documents").selectExpr(
        "doc_id", "crc32(string(doc_id)) % 10 <=> 0 AS held_out", "text"
    )
    model = train_model(docs.where("NOT held_out"))
    return score_texts(docs, model).selectExpr(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        f"{model.n_tokens}L AS train_tokens",
        *("base_score", "score", "perplexity"),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)
