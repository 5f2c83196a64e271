import numpy as np

from rasterloom.llm import parcels
from rasterloom.llm.batches import map_batches
from rasterloom.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Exchange,
    ShuffleBlock,
    delta_decode,
    delta_encode,
)
from tests.llm.support import count_rows


def test_exchange_limits_fan_out_and_reaches_every_bucket(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 4)
    exchange = Exchange(14)

    def send(batches):
        senders = (sender for batch in batches for sender in batch["id"].to_pylist())
        return exchange.post(
            ShuffleBlock.dealt(np.arange(14), np.full(14, n)) for n in senders
        )

    def unpack_block(block):
        assert len(set(block.buckets)) == 1
        yield np.repeat(block.buckets, block.sizes), block.columns[0].view(np.int64)

    sent_df = map_batches(spark.range(0, 14, 1, 14), send, SHUFFLE_BLOCK_SCHEMA)
    assert sent_df.count() == 14 * 4
    received_df = exchange.receive(
        sent_df, unpack_block, "bucket bigint, sender bigint"
    )
    assert count_rows(received_df) == {
        (bucket, sender): 1 for bucket in range(14) for sender in range(14)
    }


def test_delta_encoding_resets_for_each_run():
    values = np.array([5, 2**64 - 1, 3, 2**63, 2**63, 2**64 - 2], np.uint64)
    sizes = np.array([2, 1, 3])
    bases = np.array([5, 0, 7], np.uint64)
    decoded = delta_decode(delta_encode(values, sizes, bases), sizes)
    assert decoded.tolist() == (values - np.repeat(bases, sizes)).tolist()
