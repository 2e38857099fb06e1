"""Global feature frequencies against a plain count, gathered from many partitions."""

import numpy as np
import pyarrow as pa

from learnmart.llm.postings import FREQUENCY_BITS, opened, sealed, slot_frequencies, slot_of
from learnmart.llm.text import blocks


def test_frequencies_keep_their_slots(spark):
    texts = [" ".join(f"w{i * j % 997}" for j in range(200)) for i in range(40)]
    words = lambda block: block.words(lower=True).hashes
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(6)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the result in several partitions
    try:
        found = slot_frequencies(docs, words)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    expected = np.bincount(slot_of(words(next(blocks(pa.array(texts))))), minlength=1 << FREQUENCY_BITS)
    assert (found == expected).all()


def test_sealed_columns_come_back(size=1000):
    rng = np.random.default_rng(3)
    columns = {"a": rng.integers(0, 2**63, size).astype(np.uint64), "b": np.arange(size) - 5, "c": np.arange(size, dtype=np.uint32)}
    parts = rng.integers(-3, 4, size)
    found = pa.Table.from_batches([sealed(parts, columns), sealed(parts[:0], {k: v[:0] for k, v in columns.items()})])
    order = np.argsort(parts, kind="stable")
    for name, values in zip(columns, opened(found, {k: v.dtype for k, v in columns.items()}), strict=True):
        assert np.array_equal(values, columns[name][order])
