"""Run a single task's workload on one very large synthetic text and print the increase in peak memory, in MB."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from starfit.llm.arrays import pack_lists
from starfit.llm.language import LanguageModel
from starfit.llm.toxicity import ToxicityModel

# Text name -> (size in MB, tokens of equal byte length to sample from).
TEXT_SPECS = {
    "letters": (8, list("ACGT")),
    "lines": (16, ["bad", "ekl", "omu", "ra\n", "tu\n"]),
    "cjk": (16, [*map(chr, range(0x4E00, 0x4E60)), *"、。のは"]),
}


def generate_text(name: str) -> pa.Array:
    size_mb, tokens = TEXT_SPECS[name]
    indices = np.random.default_rng(0).integers(
        0, len(tokens), size_mb * 2**20 // len(tokens[0].encode()), np.uint8
    )
    return pc.binary_join(
        pack_lists(pa.array(tokens).take(indices), np.array([0, len(indices)])), ""
    )


def toxicity() -> Callable:
    lexicon = pa.table({"term": ["grawlix"], "log_odds": [5.0]})
    return lambda texts: list(ToxicityModel(lexicon, lexicon, -0.1)._scan(texts))


def language() -> Callable:
    return LanguageModel(
        ["one", "two"], np.arange(1), np.arange(2), np.arange(1), np.ones(1)
    )._guess


def read_memory_mb(metric: str) -> int:
    return (
        int(re.search(rf"{metric}:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        // 1024
    )
