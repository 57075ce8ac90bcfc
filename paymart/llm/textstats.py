"""Statistics of texts that tell prose from junk.

Kept apart from what learns from them: Python workers import this module only, and so do
not load a machine-learning library each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paymart.llm.text import blocks, running, span_hash, word_hashes, words

STATISTICS = ("log_bytes", "word_length", "upper", "digits", "symbols", "marks", "other_bytes",
              "line_words", "distinct_words", "distinct_lines")

_BYTE = np.arange(256)
_CLASSES = {
    "upper": (_BYTE >= 65) & (_BYTE <= 90),
    "digits": (_BYTE >= 48) & (_BYTE <= 57),
    "symbols": np.isin(_BYTE, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    "marks": np.isin(_BYTE, list(b"!\"'(),-.:;?")),
    "other_bytes": _BYTE >= 128,
}


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many different hashes each text has."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return np.bincount(text[new], minlength=len(first) - 1)


def _statistics(offsets: np.ndarray, data: np.ndarray) -> dict[str, np.ndarray]:
    size = np.diff(offsets)
    least = np.maximum(size, 1)
    hashes, first = word_hashes(data, offsets)
    starts, ends, _ = words(data, offsets)
    count = np.diff(first)
    letters = np.concatenate([[0], np.cumsum(ends - starts)])[first]
    # Lines are cut at line feeds and text ends.
    cuts = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, offsets]))
    cuts = cuts if len(cuts) else np.zeros(1, np.int64)
    line = np.searchsorted(cuts, offsets)
    lines = np.diff(line)
    stop = cuts[1:] - (data[cuts[1:] - 1] == 10) if len(cuts) > 1 else cuts[1:]
    out = {"log_bytes": np.log1p(size), "word_length": np.diff(letters) / np.maximum(count, 1),
           "line_words": count / np.maximum(lines, 1), "distinct_words": _distinct(hashes, first) / np.maximum(count, 1),
           "distinct_lines": _distinct(span_hash(running(data), cuts[:-1], stop), line) / np.maximum(lines, 1)}
    for name, member in _CLASSES.items():
        out[name] = np.diff(np.concatenate([[0], np.cumsum(member[data])])[offsets]) / least
    return out


def statistics(texts: Column) -> Column:
    """The STATISTICS of a column of whole texts, as a struct; null and empty texts have zeros."""
    def measure(column: pa.Array) -> pa.Array:
        found = [_statistics(offsets, data) for _, offsets, data in blocks(column)]
        return pa.StructArray.from_arrays([np.concatenate([np.zeros(0), *(f[n] for f in found)]) for n in STATISTICS], names=list(STATISTICS))

    return F.arrow_udf(measure, ", ".join(f"{n} double" for n in STATISTICS))(texts)
