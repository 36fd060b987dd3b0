"""SHA-256 digests of long joined texts whose parts are spread over many rows."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def joined_digests(parts: DataFrame, separator: str) -> DataFrame:
    """(key, sha256) of the texts of every key joined by `separator`.

    `parts` has the columns key, place and piece; pieces are joined in the order
    of their places. A null piece counts as empty. Rows stream through the hash,
    so a key of any length needs no more memory than one batch of rows."""
    joint = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            keys, digests = [], []
            for k, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is None or k != key:
                    if running is not None:
                        keys.append(key)
                        digests.append(running.hexdigest())
                    key, running = k, sha256()
                else:
                    running.update(joint)
                running.update((piece or "").encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), pa.array(digests, pa.string())], ["key", "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], batch.schema.field(0).type), pa.array([running.hexdigest()])], ["key", "sha256"])

    kind = parts.schema["key"].dataType.simpleString()
    rows = parts.select("key", "piece", "place").repartition("key").sortWithinPartitions("key", "place").select("key", "piece")
    return rows.mapInArrow(digest, f"key {kind}, sha256 string")
