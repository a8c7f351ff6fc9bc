"""Toxicity scoring with a weighted lexicon and an Aho-Corasick automaton.

Texts and terms share one normalisation, so case, homoglyphs, leetspeak and invisible characters
cannot hide a match. Matches inside an allowlisted phrase are ignored, and the total weight of the
rest is scaled by text length. A lexicon can be written by hand or extended from labelled data.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.llm import batches
from latebird.llm.rows import ROW_COL, pack_rows, unpack_rows
from latebird.operators.joins import Lookup
from latebird.sources.workspace import store, temporary

# Common English insults with their weights. A trailing * matches any suffix.
INSULTS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "clown": 0.5,
    "disgusting": 0.5,
    "dumb": 0.5,
    "go to hell": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "jerk": 0.5,
    "kill yourself": 2.0,
    "loser*": 0.8,
    "moron*": 1.0,
    "pathetic": 0.6,
    "scum*": 1.0,
    "shut up": 0.5,
    "stupid": 0.8,
    "trash": 0.5,
    "worthless": 0.6,
}
# Harmless phrases that contain one of the terms above.
ALLOWLISTED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
)

# Cyrillic, Greek and digit homoglyphs of Latin letters. "l" maps to "i" as "1" can mean either.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјԁ", "abekmhopctyxsijd", strict=True)),
    **dict(zip("αβεηικνορτυχ", "abenikvoptux", strict=True)),
    **dict(zip("01345789l", "oieastbgi", strict=True)),
}
# Symbols that can substitute for a letter, except at the end of a word.
_SYMBOL_SUBSTITUTIONS = {"!": "i", "$": "s", "@": "a"}
_SYMBOL_IN_WORD_RE = re.compile(r"[!$@](?=\w)")

_STEM_LENGTHS = range(4, 9)
# A stem that is one letter shorter needs more evidence by this factor to be preferred.
_PER_LETTER_PENALTY = 1.1
_MAX_TERMS_IN_MEMORY = 500_000
_VOTES_PER_TEXT = 3
_EXPLAINED_SCORE = 0.95


class _NormalisationTable(dict):
    """Translation table that lazily computes and caches each character's normalised form."""

    def __missing__(self, code_point: int) -> str:
        normalised = unicodedata.normalize("NFKC", chr(code_point)).lower()
        visible = [
            char
            for char in normalised
            if unicodedata.category(char) not in ("Cf", "Mn")
        ]
        mapped = [
            _HOMOGLYPHS.get(char, char) if char.isalnum() else " " for char in visible
        ]
        return self.setdefault(code_point, "".join(mapped))


_NORMALISATION_TABLE = _NormalisationTable()


def normalise_words(text: str) -> list[str]:
    """Normalise a text and split it into words for matching."""
    return unicodedata.normalize("NFC", text).translate(_NORMALISATION_TABLE).split()


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and the allowlisted phrases in which they are ignored.

    Both match whole words, or any suffix after a trailing ``*``. A text's score is
    1 - exp(-sensitivity * total weight / sqrt(words)). By default a 68-word text with one term of
    weight 1 scores 0.7, and a text four times as long needs twice the weight.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    sensitivity: float = 10.0

    def matches(self, words: list[str]) -> list[str]:
        """Return the terms found in normalised words, keeping the highest-weighted per position."""
        hits = [
            (end - length, -weight, end, term)
            for end, (length, weight, term) in self._automaton.iter(
                f" {' '.join(words)} "
            )
        ]
        terms, last_start, allowlisted_end = [], None, -1
        for start, _, end, term in sorted(hits):
            if not term:
                allowlisted_end = max(allowlisted_end, end + 1)
            elif start != last_start and end > allowlisted_end:
                terms.append(term)
                last_start = start
        return terms

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``score`` and the distinct ``terms`` that contribute to it."""
        scores, terms = zip(
            *[self._verdict(text) for text in _decode_texts(texts)], strict=True
        )
        return batches.to_struct_array(
            score=pa.array(scores), terms=pa.array(terms, pa.list_(pa.string()))
        )

    def votes(self, texts: pa.Array) -> pa.Array:
        """Return up to ``_VOTES_PER_TEXT`` of each text's highest-weighted terms.

        Selection stops once the chosen terms, at weight 1 each, reach ``_EXPLAINED_SCORE``.
        """
        return pa.array(map(self._votes, _decode_texts(texts)), pa.list_(pa.string()))

    def _votes(self, text: str) -> list[str]:
        words = normalise_words(text)
        term_counts = Counter(self.matches(words))
        selected = []
        for term in sorted(term_counts, key=lambda term: (-self.weights[term], term))[
            :_VOTES_PER_TEXT
        ]:
            if (
                self._score(sum(map(term_counts.get, selected)), words)
                < _EXPLAINED_SCORE
            ):
                selected.append(term)
        return selected

    def _verdict(self, text: str) -> tuple[float, list[str]]:
        """Score with symbols such as $ as punctuation and as letters; return the higher result."""
        results = []
        for variant in {
            text,
            _SYMBOL_IN_WORD_RE.sub(lambda match: _SYMBOL_SUBSTITUTIONS[match[0]], text),
        }:
            words = normalise_words(variant)
            terms = self.matches(words)
            weight = sum(map(self.weights.get, terms))
            results.append((self._score(weight, words), sorted(set(terms))))
        return max(results)

    def _score(self, weight: float, words: list[str]) -> float:
        return 1 - math.exp(-self.sensitivity * weight / math.sqrt(max(1, len(words))))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = [(term, weight, term) for term, weight in self.weights.items()]
        entries += [(phrase, math.inf, "") for phrase in ["", *self.exceptions]]
        for phrase, weight, term in sorted(entries, key=lambda entry: entry[1]):
            pattern = (
                " "
                + " ".join(normalise_words(phrase))
                + ("" if phrase.endswith("*") else " ")
            )
            automaton.add_word(pattern, (len(pattern), weight, term))
        automaton.make_automaton()
        return automaton


def english_lexicon() -> Lexicon:
    """Return a small hand-written English seed lexicon."""
    return Lexicon(INSULTS, ALLOWLISTED_PHRASES)


def score(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7) -> DataFrame:
    """Score the full ``text`` for toxicity, adding ``score``, ``predicted`` and ``terms``.

    ``predicted`` is 1 at or above the threshold. Null or empty text scores 0. Rows are scored
    independently without a shuffle, so duplicate rows get the same result and empty input gives
    empty output. Existing columns with the same names are overwritten.
    """
    result = batches.apply_arrow_udf(
        lexicon.judge, batches.encode_utf8("text"), "score double, terms array<string>"
    )
    scored_df = pack_rows(docs, judged=result).select(
        ROW_COL, batches.expand_struct(F.col("judged"))
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return unpack_rows(
        scored_df.withColumn("predicted", predicted), "score", "predicted", "terms"
    )


def extend(
    lexicon: Lexicon,
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 20_000,
    max_terms: int = 20_000,
    min_precision: float = 0.8,
) -> Lexicon:
    """Extend the lexicon with words and stems that predict a ``toxic`` label of 1 rather than 0.

    Terms are learned from at most roughly ``rows_per_class`` documents per class, sampled by a
    hash of ``doc_id``. Duplicates count once and other labels are ignored. A candidate must appear
    in at least two toxic texts, and at least ``min_precision`` of its evidence must come from toxic
    texts. Those texts then vote among the ``max_terms`` strongest candidates. A term needs at least
    two votes, and votes from a twelfth of the toxic texts containing it, which excludes words that
    merely co-occur with toxic terms. Each term is weighted by its smoothed precision.
    """
    letters_dropped = F.when(
        F.col("term").endswith("*"), _STEM_LENGTHS.stop + 1 - F.length("term")
    )
    strength = F.col("toxic") / _PER_LETTER_PENALTY ** letters_dropped.otherwise(0)
    with temporary(docs.sparkSession):
        sample = _sample_labelled_docs(docs, labels, rows_per_class)
        candidates = (
            sample.mapInArrow(
                _compute_term_weights,
                "term string, texts double, toxic double, clean double",
            )
            .groupBy("term")
            .agg(*[F.sum(name).alias(name) for name in ("texts", "toxic", "clean")])
            .withColumn("precision", F.expr("round(toxic / (toxic + clean), 6)"))
            .filter((F.col("texts") >= 2) & (F.col("precision") >= min_precision))
            .withColumn("strength", F.round(strength, 6))
            .orderBy(F.desc("strength"), "term")
            .take(max_terms)
        )
        candidate_lexicon = replace(
            lexicon, weights={row.term: row.strength for row in candidates}
        )
        votes = F.explode_outer(
            batches.apply_arrow_udf(
                candidate_lexicon.votes, F.col("text"), "array<string>"
            )
        )
        vote_counts = dict(
            sample.filter("toxic = 1").select(votes).groupBy("col").count().collect()
        )
    selected = [
        row
        for row in candidates
        if vote_counts.get(row.term, 0) >= max(2, row.texts / 12)
    ]
    learned_weights = {
        row.term: row.precision * row.texts / (row.texts + 1) for row in selected
    }
    return replace(lexicon, weights={**lexicon.weights, **learned_weights})


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    valid_labels = labels.filter("toxic IN (0, 1)").select(
        "doc_id", F.col("toxic").cast("int")
    )
    counts = valid_labels.agg(
        F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)
    ).first()
    class_size = F.get(F.lit([max(1, count) for count in counts]), F.col("toxic"))
    # Require both classes: without clean texts to compare with, every word would look toxic.
    is_sampled = F.lit(all(counts)) & (
        F.pmod(F.xxhash64("doc_id"), class_size) < rows_per_class
    )
    texts = docs.select("doc_id", batches.encode_utf8("text").alias("text"))
    labelled_df = Lookup.of(valid_labels.filter(is_sampled).distinct()).attach(
        texts, ["doc_id"]
    )
    return store(labelled_df.select("text", "toxic").distinct(), "toxicity-sample")


def _compute_term_weights(sample: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of toxic document frequency and per-class evidence for words and stems.

    Evidence is a term's share of a text's distinct words, smoothed for very short texts.
    """
    totals = {name: Counter() for name in ("texts", "toxic", "clean")}

    def flush() -> pa.RecordBatch:
        terms = list(totals["toxic"].keys() | totals["clean"].keys())
        columns = {"term": pa.array(terms, pa.string())}
        for name, by_term in totals.items():
            columns[name] = pa.array(
                list(map(by_term.get, terms)), pa.float64()
            ).fill_null(0)
            by_term.clear()
        return pa.record_batch(columns)

    for batch in sample:
        for text, is_toxic in zip(
            _decode_texts(batch["text"]), batch["toxic"].to_pylist(), strict=True
        ):
            words = set(normalise_words(text))
            stems = [
                f"{word[:n]}*"
                for n in _STEM_LENGTHS
                for word in words
                if len(word) >= n
            ]
            evidence = totals["toxic" if is_toxic else "clean"]
            increment = 1 / (len(words) + 50)
            for term in chain(words, stems):
                evidence[term] = evidence.get(term, 0.0) + increment
            if is_toxic:
                totals["texts"].update(words.union(stems))
            if len(evidence) > _MAX_TERMS_IN_MEMORY:
                yield flush()
    yield flush()


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (text.as_py().decode(errors="replace") for text in texts)
