"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a naive Bayes classifier over hashed byte
n-grams separates the languages with that bit set from the rest (Ghani, "Using Error-Correcting
Codes for Text Classification", 2000). Decoding selects the codeword with the lowest exponential
loss, weighting each bit by its classifier's accuracy on that language (Escalera, Pujol and Radeva,
"On the Decoding Process in Ternary Error-Correcting Output Codes", 2010).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.llm import batches
from latebird.llm.rows import ROW_COL, pack_rows, unpack_rows
from latebird.sources.workspace import store, temporary

UNDETERMINED = "und"

_HASH_BITS = 17
_SMOOTHING = 1e-6
_MAX_MARGIN = 2.0
# Scores are loss ** -_SHARPNESS, normalised across languages.
_SHARPNESS = 3
_CELL_SCHEMA = "cell long, value double"
_NOT_LETTERS = (string.digits + string.punctuation + "\0").encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))


@dataclass(frozen=True)
class LanguageCode:
    """An ECOC model: language codewords, per-bit classifiers and their reliability weights.

    ``codewords`` and ``trust`` have one row per language, and ``weights`` has one row per n-gram
    hash bucket. All three have one column per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def from_profiles(
        cls, languages: list[str], profiles: np.ndarray
    ) -> "LanguageCode":
        """Build classifiers from n-gram frequencies, scaled so that typical margins are +/-1."""
        codebook = codewords(len(languages))
        is_set = codebook > 0
        pos_mix = is_set / is_set.sum(axis=0)
        neg_mix = ~is_set / (~is_set).sum(axis=0)
        weights = np.log(
            (profiles.T @ pos_mix + _SMOOTHING) / (profiles.T @ neg_mix + _SMOOTHING)
        )
        margins = profiles @ weights
        min_pos_margin = margins.min(axis=0, where=is_set, initial=np.inf)
        max_neg_margin = margins.max(axis=0, where=~is_set, initial=-np.inf)
        scale = np.maximum((margins * (pos_mix - neg_mix)).sum(axis=0) / 2, _SMOOTHING)
        # N-grams not seen in any language keep a weight of zero.
        weights[profiles.any(axis=0)] -= (min_pos_margin + max_neg_margin) / 2
        return cls(
            languages,
            codebook,
            (weights / scale).astype(np.float32),
            np.ones(codebook.shape),
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's margin per text; a positive margin predicts a set bit."""
        features = map(_ngram_frequencies, texts.to_pylist())
        margins = np.stack(
            [freqs @ self.weights.take(buckets, axis=0) for buckets, freqs in features]
        )
        return margins.clip(-_MAX_MARGIN, _MAX_MARGIN)

    def decode(self, texts: pa.Array) -> pa.Array:
        """Return each text's predicted ``language``, ``score`` and ``lead`` over the runner-up."""
        if len(self.languages) < 2:
            scores = np.full(len(texts), float(len(self.languages)))
            labels = pa.repeat([*self.languages, UNDETERMINED][0], len(texts))
            return batches.to_struct_array(
                language=labels, score=scores, lead=np.ones(len(texts))
            )
        odds = np.exp(self.margins(texts))
        bit_weights = self.trust / self.trust.sum(axis=1, keepdims=True)
        pos_weights = bit_weights * (self.codewords > 0)
        losses = (1 / odds) @ pos_weights.T + odds @ (bit_weights - pos_weights).T
        best_loss, second_loss = np.sort(losses, axis=1)[:, :2].T
        return batches.to_struct_array(
            language=pa.array(self.languages).take(losses.argmin(axis=1)),
            score=1 / ((best_loss[:, None] / losses) ** _SHARPNESS).sum(axis=1),
            lead=1 - best_loss / second_loss,
        )

    def count_right_bits(
        self, labelled: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the correctly classified texts for each language and bit."""
        correct = np.zeros(self.codewords.shape)
        for batch in labelled:
            labels = batch["language"].to_numpy()
            np.add.at(
                correct,
                labels,
                self.margins(batch["text"]) * self.codewords[labels] > 0,
            )
        yield _to_sparse_batch(correct)


def codewords(n_languages: int) -> np.ndarray:
    """Build codewords from Hadamard matrix rows, dropping constant and duplicate columns.

    For up to five languages the code is exhaustive: it contains every binary split.
    """
    size = max(16, 1 << (n_languages - 1).bit_length())
    rows = np.array(sorted(range(size), key=int.bit_count)[:n_languages], int)
    codebook = np.where(np.bitwise_count(rows[:, None] & np.arange(size)) % 2, -1, 1)
    non_constant = codebook[:, (codebook < 0).any(axis=0)]
    return np.unique(non_constant, axis=1) if non_constant.size else non_constant


def fit(
    labelled: DataFrame, rows_per_language: int = 5000, max_languages: int = 128
) -> LanguageCode:
    """Fit a model on ``text`` for the ``max_languages`` most frequent values of ``lang``.

    Each language is downsampled to at most about ``rows_per_language`` full texts, using a hash of
    ``doc_id`` and ``text``, and then deduplicated. Rows with no language or no letters are skipped.
    """
    valid = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = (
        valid.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages)
    )
    languages = [language for language, _ in counts]
    if len(languages) < 2:
        return LanguageCode.from_profiles(
            languages, np.zeros((len(languages), 2**_HASH_BITS))
        )

    lang_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    lang_count = F.get(F.lit([count for _, count in counts]), lang_index)
    sampled = valid.filter(
        F.pmod(F.xxhash64("doc_id", "text"), lang_count) < rows_per_language
    )
    with temporary(labelled.sparkSession):
        texts = sampled.select(
            lang_index.alias("language"), batches.encode_utf8("text").alias("text")
        )
        train_set = store(texts.distinct(), "language-sample")
        shape = (len(languages), 2**_HASH_BITS)
        totals = _sum_partial_matrices(
            train_set.mapInArrow(partial(_aggregate_ngrams, shape), _CELL_SCHEMA), shape
        )
        model = LanguageCode.from_profiles(
            languages, totals / totals.sum(1, keepdims=True).clip(1)
        )
        correct = _sum_partial_matrices(
            train_set.mapInArrow(model.count_right_bits, _CELL_SCHEMA),
            model.trust.shape,
        )
    return replace(model, trust=correct + 1)


def identify_languages(
    docs: DataFrame, model: LanguageCode, min_lead: float = 0.15
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns based on the full ``text``.

    A text is ambiguous if the relative gap between its two lowest losses is below ``min_lead``, as
    with mixed languages or an unknown script. Ties go to the more frequent language. A text that
    is null or has no letters is labelled ``und`` with score 0 and flagged as ambiguous. A model
    with no languages labels all other texts ``und`` with score 0, but does not flag them. Rows are
    classified independently, with no shuffle. Existing columns with these names are overwritten.
    """
    schema = "language string, score double, lead double"
    decoded = batches.apply_arrow_udf(model.decode, batches.encode_utf8("text"), schema)
    packed = pack_rows(docs, has_letter=F.col("text").rlike(r"\p{L}"), decoded=decoded)
    has_letter = F.col("has_letter")
    labelled = packed.select(
        ROW_COL, has_letter, batches.expand_struct(F.col("decoded"))
    ).withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("language")).otherwise(UNDETERMINED),
            "score": F.when(has_letter, F.col("score")).otherwise(0.0),
            "ambiguous": F.when(has_letter, F.col("lead") < min_lead).otherwise(True),
        }
    )
    return unpack_rows(labelled, "lang_pred", "score", "ambiguous")


def _ngram_frequencies(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of byte 1- to 4-grams and their normalised square-root counts."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_NON_LETTERS_TO_SPACES)
        .split()
    )
    padded = b" %b " % b" ".join(words)
    windows = np.ndarray(len(padded), "<u4", padded + bytes(3), strides=1).copy()
    ngrams = np.concatenate(
        [windows & 0xFF, windows & 0xFFFF, windows & 0xFFFFFF, windows]
    )
    hashed = ngrams * np.uint32(0x9E3779B1) >> (32 - _HASH_BITS)
    buckets, counts = np.unique(hashed, return_counts=True)
    sqrt_counts = np.sqrt(counts, dtype=np.float32)
    return buckets, sqrt_counts / sqrt_counts.sum()


def _aggregate_ngrams(
    shape: tuple[int, int], labelled: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(shape)
    for batch in labelled:
        for language, text in zip(
            batch["language"].to_pylist(), batch["text"], strict=True
        ):
            buckets, freqs = _ngram_frequencies(text.as_py())
            totals[language][buckets] += freqs
    yield _to_sparse_batch(totals)


def _to_sparse_batch(matrix: np.ndarray) -> pa.RecordBatch:
    nonzero = np.flatnonzero(matrix)
    return pa.record_batch({"cell": nonzero, "value": matrix.ravel()[nonzero]})


def _sum_partial_matrices(cells: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the sparse per-task matrices into a dense matrix of the given shape."""
    totals = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    matrix = np.zeros(shape)
    matrix.put(totals["cell"].to_numpy(), totals["value"].to_numpy())
    return matrix
