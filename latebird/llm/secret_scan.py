"""Secret detection and redaction using built-in Spark functions, without a shuffle.

Regexes match credential assignments, access keys and long hexadecimal strings. Any other long
token is flagged if the randomness tests reject it as ordinary text, with the false discovery
rate controlled across the candidates of each document.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.llm import randomness
from latebird.llm.arrays import let, prefix_scan

# Secret kinds, in tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
# Java regex checks explicitly listed characters in one lookup, but tests ranges sequentially.
_TOKEN_CHARACTER = f"[{string.ascii_letters}{string.digits}+/_-]"
LONG_TOKEN_PATTERN = f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{20,}}"


def scan(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in the full ``text``.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then in ``SECRET_KINDS`` order. Spans of different kinds may overlap, but a ``random`` span is
    dropped if another span contains it. Null or empty text yields no spans. Rows are scanned
    independently, so duplicate rows get the same spans and empty input gives empty output. An
    existing ``secrets`` column is overwritten.
    """
    return docs.withColumn(
        "secrets", _find_secrets(F.col("text"), false_discovery_rate)
    )


def redact(
    docs: DataFrame, placeholder: str = "[REDACTED]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace the secrets that ``scan`` finds in ``text`` with a placeholder.

    Overlapping or adjacent spans share one placeholder. No rows are dropped. Texts without
    secrets, null texts and all other columns are unchanged.
    """
    text = F.col("text")

    def redact_text(spans: Column) -> Column:
        return F.when(F.size(spans) == 0, text).otherwise(
            _replace_spans(text, spans, placeholder)
        )

    return docs.withColumn(
        "text", let(_find_secrets(text, false_discovery_rate), redact_text)
    )


def _find_secrets(text: Column, false_discovery_rate: float) -> Column:
    text = F.coalesce(text, F.lit(""))
    assignment_text = F.when(text.contains("=") | text.contains(":"), text).otherwise(
        ""
    )
    assignments = F.filter(
        _find_matches(assignment_text, ASSIGNMENT_PATTERN),
        lambda match: F.length(F.regexp_extract(match["text"], ASSIGNMENT_PATTERN, 2))
        >= MIN_VALUE_LENGTH,
    )
    scored_tokens = F.transform(
        _find_matches(text, LONG_TOKEN_PATTERN),
        lambda match: match.withField(
            "p_text", randomness.run_randomness_tests(match["text"])["p_text"]
        ),
    )
    spans = F.concat(
        _matches_to_spans("assign", assignments),
        _matches_to_spans("access", _find_matches(text, ACCESS_KEY_PATTERN)),
        _matches_to_spans("hex", _find_matches(text, HEX_PATTERN)),
        _matches_to_spans(
            "random",
            randomness.weighted_benjamini_hochberg(scored_tokens, false_discovery_rate),
        ),
    )
    filtered_spans = let(F.sort_array(spans), _drop_contained_spans)
    return F.transform(filtered_spans, lambda span: span.dropFields("rank"))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``text``, ``length`` and ``end`` of each leftmost non-overlapping regex match."""

    def to_struct(match: Column, end: Column) -> Column:
        return F.struct(
            match.alias("text"), F.length(match).alias("length"), end.alias("end")
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = prefix_scan(deltas, lambda acc, delta: acc + delta)
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, to_struct)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _matches_to_spans(kind: str, matches: Column) -> Column:
    def to_span(match: Column) -> Column:
        return F.struct(
            (match["end"] - match["length"]).alias("start"),
            F.lit(SECRET_KINDS.index(kind)).alias("rank"),
            match["end"].alias("end"),
            F.lit(kind).alias("kind"),
        )

    return F.transform(matches, to_span)


def _reach(spans: Column) -> Column:
    """Return the running maximum of the end offsets of the sorted spans."""
    return prefix_scan(spans["end"], lambda acc, end: F.greatest(acc, end))


def _drop_contained_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != "random") | (span["end"] > max_ends[i]),
        )

    return let(F.array_prepend(_reach(spans), 0), filter_spans)


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with the placeholder, slicing the text as UTF-32 for constant-time indexing."""

    def build_segments(utf32_bytes: Column) -> Column:
        def build_segment(end: Column, i: Column) -> Column:
            next_start = F.coalesce(F.get(spans, i + 1)["start"], F.length(text) + 1)
            gap = F.substring(utf32_bytes, 4 * end + 1, 4 * (next_start - end))
            segment = F.concat(F.lit(placeholder.encode("utf-32-be")), gap)
            return F.when(next_start > end, F.decode(segment, "UTF-32"))

        return F.transform(_reach(spans), build_segment)

    suffix = F.array_join(let(F.encode(text, "UTF-32"), build_segments), "")
    return F.concat(F.left(text, spans[0]["start"]), suffix)
