"""Score text with an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998)."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions.sql import aggregate
from rasterloom.llm.arrays import RaggedArray
from rasterloom.llm.batches import Columns, map_batches, replace_column
from rasterloom.llm.hash_arrays import ShardedHashTable
from rasterloom.llm.ngram_counts import (
    CHUNK_BYTES,
    count_ngrams,
    ngram_columns,
    ngram_hashes,
    start_hash,
    tokenise,
)
from rasterloom.runtime import new_scratch_dir
from rasterloom.storage import DEFAULT_STORAGE

ORDER = 3
BASE_SMOOTHING = 0.1

# Discounts for counts of 1, 2 and 3+, used when valid ones cannot be estimated for an order.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


@dataclass(frozen=True)
class KneserNeyModel:
    """The table locations, discounts and corpus statistics of a trained model.

    ``tables[n]`` holds the n-grams and ``discounts[n - 1]`` their three discounts. ``n_tokens`` is
    the total number of training tokens and ``n_words`` is the vocabulary size.
    """

    words: ShardedHashTable
    tables: list[ShardedHashTable]
    discounts: list[list[float]]
    n_tokens: int
    n_words: int

    @classmethod
    def load(cls, folder: str) -> KneserNeyModel:
        """Load the latest model that :func:`train_model` completed in ``folder``."""
        filesystem, path = DEFAULT_STORAGE.locate(f"{folder}/model.json")
        with filesystem.open_input_stream(path) as stream:
            fields = json.loads(stream.readall())
        tables = [ShardedHashTable(**table) for table in fields["tables"]]
        return cls(
            **fields | {"words": ShardedHashTable(**fields["words"]), "tables": tables}
        )

    def probabilities(self, ids: RaggedArray) -> np.ndarray:
        """Return the probability of each token in ``ids`` given the preceding tokens of its text.

        Starts from a uniform distribution over the vocabulary plus one unknown word. Each order
        with an observed context then interpolates its discounted count with the lower-order result.
        """
        ngrams = ngram_columns(ids, len(self.discounts))
        n_tokens = len(ids.values)
        probability = np.full(n_tokens, 1 / (self.n_words + 1))
        context = np.repeat(self.tables[0].look_up(start_hash(0))[1:], n_tokens, axis=1)
        for n, discounts in enumerate(self.discounts, 1):
            count, *context_counters = self.tables[n].look_up(
                ngram_hashes(ngrams[-n:], n_tokens)
            )
            discounted_count = count - np.array([0, *discounts])[np.minimum(count, 3)]
            backoff_mass = sum(
                discount * n_types for discount, n_types in zip(discounts, context[1:])
            )
            interpolated_count = discounted_count + backoff_mass * probability
            np.divide(
                interpolated_count, context[0], out=probability, where=context[0] > 0
            )
            if context_counters:
                context = np.roll(context_counters, 1, axis=1)
                context[:, ids.offsets[:-1]] = self.tables[n].look_up(start_hash(n))[1:]
        return probability

    def score(self, texts: pa.Array) -> Columns:
        """Compute the columns that :func:`score_texts` adds."""
        hashes, tokens = tokenise(texts)
        counts, ids = (column[tokens.values] for column in self.words.look_up(hashes))
        base_probs = (counts + BASE_SMOOTHING) / (
            self.n_tokens + BASE_SMOOTHING * (self.n_words + 1)
        )
        model_probs = self.probabilities(RaggedArray(ids, tokens.offsets))
        n_known, base_score, score = (
            np.add.reduceat(values, tokens.offsets[:-1])
            for values in (np.sign(counts), np.log10(base_probs), np.log10(model_probs))
        )
        return (
            tokens.lengths,
            n_known,
            base_score,
            score,
            10 ** (-score / tokens.lengths),
        )


def train_model(
    docs: DataFrame, folder: str | None = None, order: int = ORDER
) -> KneserNeyModel:
    """Train a model on ``text`` and save it in ``folder`` (default: a new shared scratch folder).

    Duplicate rows are counted each time, and null text is treated as empty. With empty input, the
    model contains only the unknown word. An existing model in ``folder`` stays usable until
    training completes.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    folder = folder or new_scratch_dir(spark, "language-model")
    words, tables = count_ngrams(
        docs.select("text"), f"{folder}/{uuid.uuid4().hex[:12]}", order
    )
    histograms, totals = _counts_of_counts(spark, [words, *tables[1:]])
    discounts = [estimate_discounts(*row[1:5].tolist()) for row in histograms[1:]]
    model = KneserNeyModel(
        words, tables, discounts, int(totals[0]), int(histograms[0].sum())
    )
    DEFAULT_STORAGE.write(f"{folder}/model.json", [json.dumps(asdict(model)).encode()])
    return model


def score_texts(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Replace ``text`` with its scores. Workers memory-map the model, so no shuffle is needed.

    Adds ``n_tokens`` (the words plus an end token), ``n_known`` (tokens seen in training),
    ``score`` (the log10 probability), ``perplexity``, and ``base_score``, a baseline log10
    probability from an additively smoothed unigram model. Other columns pass through unless they
    have one of those names.

    Null or empty text is scored as just the end token. Rows are scored independently, texts are
    never truncated, and empty input gives an empty result.
    """
    return replace_column(docs, "text", model.score, _SCORES_SCHEMA, CHUNK_BYTES)


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate an order's discounts from the number of its n-grams with counts of 1 to 4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _counts_of_counts(
    spark: SparkSession, tables: list[ShardedHashTable]
) -> tuple[np.ndarray, ...]:
    """Return each table's histogram of counts (bins 0 to 4, then 5+) and the sum of its counts."""

    def read_shard_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for table_index, table in enumerate(tables):
                if shard < table.n_shards:
                    (counts, *_), n_entries = table.distinct_counters(shard)
                    yield np.full(len(counts), table_index), counts, n_entries

    shards_df = spark.range(max(table.n_shards for table in tables))
    shard_histograms_df = map_batches(
        shards_df, read_shard_histograms, "number int, n bigint, entries bigint"
    )
    capped_df = shard_histograms_df.selectExpr("*", "least(n, 5) AS capped")
    histograms_df = aggregate(
        capped_df,
        ["number", "capped"],
        entries="sum(entries)",
        total="sum(n * entries)",
    )
    histograms = np.zeros((len(tables), 6), np.int64)
    totals = np.zeros(len(tables), np.int64)
    for row in histograms_df.collect():
        histograms[row.number, row.capped] = row.entries
        totals[row.number] += row.total
    return histograms, totals
