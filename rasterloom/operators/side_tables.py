"""Side tables that every task reads and that may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyarrow import dataset
from pyspark.sql import DataFrame

from rasterloom.runtime import new_scratch_dir
from rasterloom.sinks.tables import write_table
from rasterloom.storage import DEFAULT_STORAGE


@dataclass(frozen=True)
class SideTable:
    """A numeric table in the shared scratch directory, streamed by tasks instead of broadcast."""

    folder: str

    @classmethod
    def of(cls, df: DataFrame, purpose: str) -> SideTable:
        folder = new_scratch_dir(df.sparkSession, purpose)
        write_table(df.hint("rebalance"), folder)
        return cls(folder)

    def batches(self, batch_size: int) -> Iterator[list[np.ndarray]]:
        """Yield column arrays of up to ``batch_size`` rows in a stable order. Runs in a task."""
        filesystem, path = DEFAULT_STORAGE.locate(self.folder)
        arrow_dataset = dataset.dataset(path, filesystem=filesystem)
        for batch in arrow_dataset.to_batches(batch_size=batch_size, use_threads=False):
            if len(batch):
                yield [column.to_numpy() for column in batch.columns]
