"""Small synthetic corpora and vectors for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row key node root group tile side count size order offset shard slot position score Score2 "
    "terms secrets token_ids ambiguous language fingerprint vector _salt _range a.b"
).split()

SYLLABLES = {
    "ka": "ka ki ku ta ti mo no ra ri".split(),
    "sch": "sch ung ei ber lich tz ö en".split(),
    "eau": "eau oi é que ment ç ou le".split(),
    "ру": "ру ст во ни ка же ло".split(),
    "wy": "wy ll dd gw ch ae yr".split(),
    "zz": "zz gli io cc re tto ia".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "ka") -> str:
    """Generate random text from the syllables of a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[str | None | Sequence]) -> DataFrame:
    """Build a documents DataFrame from texts (with sequential IDs) or tuples of leading columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column containing its own name."""
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])
