"""Blocks of texts keep the memory of a task small."""

import tracemalloc

import numpy as np
import pyarrow as pa

from learnmart.llm.quality import rule_statistics
from learnmart.llm.text import blocks


def test_memory_does_not_grow_with_a_batch():
    rng = np.random.default_rng(4)
    text = " ".join(f"w{n}" for n in rng.integers(0, 50_000, 700))  # made up for the test
    texts = pa.array([text] * 2_000)
    tracemalloc.start()
    try:
        words = sum(int(rule_statistics(block)["n_words"].sum()) for block in blocks(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 700 * 2_000
    assert peak < 100 << 20
