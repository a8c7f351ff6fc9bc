"""Word counting and hashing, with words delimited by ASCII whitespace."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def word_count(text_col: str) -> Column:
    """Count the words in a text column, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word in order, after lowercasing ASCII letters."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
