import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from rasterloom.llm import queries
from rasterloom.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)
from rasterloom.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    documents,
    random_text,
    with_conflicting_columns,
)


@cache
def vocabulary():
    return Vocabulary.from_tokenizer_json(
        queries.tokenizer_file(queries.TOKENIZER_JSON)
    )


def reference_chunks(rows, capacity=1024):
    """Yield (doc_id, piece, start, length, token ID bytes) per piece, using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file(queries.TOKENIZER_JSON)))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def sequence_lengths(packed_rows, capacity=1024):
    """Return each sequence's length, asserting that it has no gap, overlap or overflow."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_query_matches_reference_with_little_padding(spark, corpus, texts):
    packed_df = queries.packed_pieces(spark, corpus)
    assert count_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in reference_chunks(texts)
    )
    lengths = sequence_lengths(packed_df.collect())
    assert len(lengths) <= 1.01 * sum(lengths) / 1024


def test_each_placement_minimises_the_sum_of_squares():
    def cost(gaps):
        return sum(
            count**2 for count in Counter(gap for gap in gaps.values() if gap).values()
        )

    lengths = random.Random(0).choices(range(1, 20), k=400)
    gaps = {}
    for index, (length, bin_id, offset) in enumerate(
        zip(lengths, *pack_sum_of_squares(lengths, 20))
    ):
        candidate_costs = [
            cost(gaps | {key: gap - length})
            for key, gap in gaps.items()
            if gap >= length
        ]
        assert (bin_id == index) == (not candidate_costs)
        assert offset == 20 - gaps.get(bin_id, 20)
        gaps[bin_id] = 20 - offset - length
        assert not candidate_costs or cost(gaps) == min(candidate_costs)


def test_packs_edge_cases_across_multiple_pools(spark, scattered):
    boundary_texts = [" a" * n for n in (30, 31, 32, 63, 64)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, random_text(1, 20_000)]),
        *[(None, "tie")] * 40,
    ]
    pieces = split_into_pieces(
        with_conflicting_columns(documents(spark, rows)), vocabulary(), 32
    )
    packed_df = pack_pieces(
        pieces.selectExpr("*", "0 AS row_id", "0 AS offset"), 32, pieces_per_pool=20
    )
    assert count_rows(packed_df, *pieces.columns) == Counter(reference_chunks(rows, 32))
    sorted_rows = packed_df.orderBy("offset").collect()
    sequence_lengths(sorted_rows, 32)

    pieces_by_sequence = defaultdict(list)
    for row in sorted_rows:
        pieces_by_sequence[row.sequence_id].append((row.ids, row.doc_id, row.offset))
    for sequence in assemble_sequences(packed_df).collect():
        ids, doc_ids, offsets = map(
            list, zip(*pieces_by_sequence.pop(sequence.sequence_id))
        )
        assert tuple(sequence)[1:] == (b"".join(ids), doc_ids, offsets)
    assert not pieces_by_sequence


def test_empty_table(spark):
    assert (
        pack_pieces(split_into_pieces(documents(spark, []), vocabulary())).count() == 0
    )
