"""Training steps of the language model, on a made-up lexicon."""

from __future__ import annotations

import tracemalloc

import numpy as np

from postpulse.llm.log_bilinear import BATCH, ENDINGS, NOISE, Lexicon, NoiseContrast


def test_a_step_reuses_its_table_of_drawn_words():
    """The table of every token with every drawn word is most of a step's work; copies of it cost time."""
    top, contexts = 200, 40
    context_of = np.concatenate([np.arange(top) % contexts, contexts + np.arange(ENDINGS)])
    lexicon = Lexicon(np.arange(top, dtype=np.uint64), np.full(top, 9), np.arange(top), context_of,
                      np.full(top + ENDINGS, 9), np.full(ENDINGS, 5), 9 * (top + ENDINGS), 1000)
    draw = np.random.default_rng(2)
    model = NoiseContrast(lexicon, [draw.normal(0, 0.1, size).astype(np.float32) for size in lexicon.sizes], (0, 0))
    words = draw.integers(0, top, BATCH), draw.integers(0, contexts, BATCH), draw.integers(0, contexts, BATCH)
    model.step(*words)
    tracemalloc.start()
    try:
        model.step(*words)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 3.4 * BATCH * NOISE * 4
