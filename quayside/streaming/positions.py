"""Drop records that a stream reads again, remembering ranges of offsets instead of single positions.

State is kept per topic, partition and block of offsets. A stretch without gaps is one range, however
many records it holds, so a block costs as many ranges as it has gaps. Blocks also spread a busy
partition over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Offsets in one block, as a power of two.
BLOCK_BITS = 16
PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: State off the JVM heap, of which a round stores only its changes.
SMALL_COMMITS = {
    "spark.sql.streaming.stateStore.providerClass": PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def within(offsets: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which offsets lie in one of the ranges; ``first`` and ``last`` are sorted and don't overlap."""
    place = np.searchsorted(first, offsets, "right") - 1
    return (place >= 0) & (offsets <= np.append(last, -1)[place])


def joined(offsets: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with new offsets added; neighbours grow together."""
    first, last = np.sort(np.append(first, offsets)), np.sort(np.append(last, offsets))
    apart = first[1:] > last[:-1] + 1
    return first[np.append(True, apart)], last[np.append(apart, True)]


class FirstReads(StatefulProcessor):
    """Passes on each record whose offset hasn't been seen in its block."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.ranges = handle.getValueState("ranges", "first array<bigint>, last array<bigint>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        stored = self.ranges.get() if self.ranges.exists() else ([], [])
        first, last = (np.array(side, dtype=np.int64) for side in stored)
        for batch in rows:
            offsets = batch["offset"].to_numpy(np.int64)
            new = ~within(offsets, first, last) & ~batch["offset"].duplicated().to_numpy()
            if new.any():
                first, last = joined(offsets[new], first, last)
            yield batch[new]
        self.ranges.update((first.tolist(), last.tolist()))

    def close(self) -> None:
        pass


def first_reads(records: DataFrame) -> DataFrame:
    """Each record of a stream once, however late a copy comes; columns stay as they are.

    Rows with equal ``topic``, ``partition`` and ``offset`` are copies of one record. The state lives in
    RocksDB, off the JVM heap, and survives restarts in the checkpoint.
    """
    records.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", PROVIDER)
    nested = {f.name: f.dataType for f in records.schema if isinstance(f.dataType, T.ArrayType | T.StructType | T.MapType)}
    flat = records.withColumns({name: F.to_json(name) for name in nested})
    kept = (
        flat.withColumn("_block", F.shiftright("offset", BLOCK_BITS))
        .groupBy("topic", "partition", "_block")
        .transformWithStateInPandas(FirstReads(), flat.schema, "Append", "None")
    )
    return kept.withColumns({name: F.from_json(name, kind) for name, kind in nested.items()})
