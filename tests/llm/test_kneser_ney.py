import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rasterloom.llm import queries
from rasterloom.llm.arrays import RaggedArray
from rasterloom.llm.hash_arrays import ShardedHashTable
from rasterloom.llm.kneser_ney import KneserNeyModel, score_texts, train_model
from rasterloom.llm.ngram_counts import tokenise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    with_conflicting_columns,
    split_words,
)


class ReferenceModel:
    """Dictionary-based textbook implementation of the modified Kneser-Ney model."""

    def __init__(self, texts, order=3):
        self.order = order
        self.words = Counter(token for text in texts for token in self.tokens(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.sums = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)
        for context, follower_counts in self.followers.items():
            discounts = self.discounts[len(context) + 1]
            self.sums[context] = sum(follower_counts.values()), sum(
                discounts[min(c, 3)] for c in follower_counts.values()
            )

    @staticmethod
    def tokens(text):
        return [*split_words(ascii_lower(text)), "the end"]

    @staticmethod
    def estimate(n):
        if n[1] and n[2] and n[3]:
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text):
        padded = ["the start"] * (self.order - 1) + self.tokens(text)
        return zip(*(padded[k:] for k in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        if ngram[:-1] not in self.sums:
            return self.probability(ngram[1:])
        count, (total, backoff_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.sums[ngram[:-1]],
        )
        discounted = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted + backoff_mass * self.probability(ngram[1:])) / total

    def scores(self, text, total):
        counts = [self.words[token] for token in self.tokens(text)]
        base_score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(self.words) + 1)))
            for c in counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return len(counts), sum(map(bool, counts)), base_score, score


def assert_scores(rows, texts, model):
    total = model.words.total()
    for row in rows:
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(model.scores(texts[row.doc_id], total), rel=1e-9)


def markov_text(seed, n_words):
    """Generate synthetic text from a first-order Markov chain."""
    rng, word, words = random.Random(seed), 0, []
    for _ in range(n_words):
        word = (word * 7 + int(rng.expovariate(0.6))) % 300
        words.append(f"W{word}")
    return " ".join(words)


def test_query_matches_reference_model(spark, corpus, texts):
    held_out = {
        doc_id for doc_id, _ in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    model = ReferenceModel([text for doc_id, text in texts if doc_id not in held_out])
    rows = queries.language_model_scores(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(dict(texts))
    assert {row.doc_id for row in rows if row.held_out} == held_out
    assert {row.train_tokens for row in rows} == {model.words.total()}
    assert_scores(rows, dict(texts), model)


@pytest.mark.parametrize("order", [1, 4])
def test_saved_model_scores_edge_cases(spark, tmp_path, order):
    train_texts = [
        *EDGE_CASE_TEXTS[:8],
        *EDGE_CASE_TEXTS[:8],
        *(markov_text(n, 200) for n in range(40)),
    ]
    train_model(documents(spark, enumerate(train_texts)), str(tmp_path), order)
    texts = [*EDGE_CASE_TEXTS, markov_text(1, 200), markov_text(99, 50_000)]
    docs = with_conflicting_columns(documents(spark, [*enumerate(texts), (0, None)]))
    rows = score_texts(docs, KneserNeyModel.load(str(tmp_path))).collect()
    assert [row.page for row in rows] == ["theirs"] * (len(texts) + 1)
    assert_scores(rows, texts, ReferenceModel(train_texts, order))


def test_model_is_normalised_and_shuffling_raises_perplexity(spark):
    model = train_model(documents(spark, [(n, markov_text(n, 300)) for n in range(60)]))
    hashes, _ = tokenise(pa.array([" ".join(f"w{n}" for n in range(301))]))
    vocab_ids = np.unique(model.words.look_up(hashes)[1])
    for context in ([], vocab_ids[5:6], vocab_ids[7:9], [0, 0]):
        texts = np.array([[*context, word] for word in vocab_ids])
        ids = RaggedArray.from_lengths(texts.ravel(), [texts.shape[1]] * len(texts))
        assert model.probabilities(ids).reshape(texts.shape)[
            :, -1
        ].sum() == pytest.approx(1)

    words = markov_text("held out", 2000).split()
    shuffled = random.Random(0).sample(words, len(words))
    original_perplexity, shuffled_perplexity = model.score(
        pa.array([" ".join(words), " ".join(shuffled)])
    )[-1]
    assert original_perplexity < 10 and shuffled_perplexity > 300


def test_hash_table_lookup_matches_only_stored_keys(tmp_path):
    hashes = np.random.default_rng(0).integers(2**64, size=40_000, dtype=np.uint64)
    table = ShardedHashTable(str(tmp_path), n_shards=3, width=2, compact=True)
    is_stored = (np.arange(len(hashes)) % 2 == 0) & (table.shard_of(hashes) != 1)
    counters = np.stack([np.arange(1, len(hashes) + 1), hashes % 3]).astype(np.int64)
    for shard in range(3):
        in_shard = is_stored & (table.shard_of(hashes) == shard)
        table.write_shard(shard, hashes[in_shard], counters[:, in_shard])
    assert (table.look_up(hashes) == counters * is_stored).all()


def test_empty_table(spark):
    model = train_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).count() == 0
    assert_scores(
        score_texts(documents(spark, [(0, "a b")]), model).collect(),
        ["a b"],
        ReferenceModel([]),
    )
