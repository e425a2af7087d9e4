"""Finding and redacting credentials, with built-in functions only and without a shuffle of texts.

Fixed patterns find assignments to telling names, access key ids and long hexadecimal strings. Other
long tokens are put to two character Markov models, one of random strings and one of ordinary
identifiers, and count as secrets if their log-likelihood ratio clearly favours the first.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    element_at,
    explode,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from riskframe.llm.expressions import element_or_zero, array_literal, let, prefix_scan
from riskframe.llm.tasks import text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"

TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHAR_CLASS = "[A-Za-z0-9+/_-]"
_N_CODES = 128
_SMOOTHING = 0.5
# This much of each state's probability is spread evenly, so no single step decides a token.
_UNIFORM_WEIGHT = 0.05


def _encode_transitions(token: Column) -> Column:
    """Each step of a token as one number: the previous character (0 at first) and the next."""

    def steps(codes: Column) -> Column:
        return transform(
            codes, lambda code, at: element_or_zero(codes, at - 1) * _N_CODES + code
        )

    return let(transform(split(token, ""), lambda character: F.ascii(character)), steps)


@dataclass(frozen=True)
class RandomnessModel:
    """Per transition, the log of how much likelier it is in a random string than in a name."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Count transitions in all rows of (``sample``, ``is_random``), skipping nulls.

        Only the two tables of counts are collected. Without samples no token looks random.
        """
        tokens = explode(regexp_extract_all("sample", lit(f"{_TOKEN_CHAR_CLASS}+"), 0))
        labelled = samples.select(
            col("is_random").cast("boolean"), tokens.alias("token")
        )
        steps = labelled.dropna().select(
            "is_random", explode(_encode_transitions(col("token")))
        )
        counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
        for is_random, step, count in steps.groupBy(*steps.columns).count().collect():
            counts[is_random][step] = count
        random = _log_probabilities(counts[True])
        ordinary = _log_probabilities(counts[False])
        ratios = (
            random.get(step, 0) - ordinary.get(step, 0) for step in range(_N_CODES**2)
        )
        return cls(tuple(round(ratio, 4) for ratio in ratios))

    def log_ratio(self, token: Column) -> Column:
        """The log-likelihood ratio of an ASCII token: positive if it looks random."""
        ratios = array_literal(self.log_ratios, "double")
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda total, step: total + get(ratios, step),
        )


def _log_probabilities(counts: dict[int, int]) -> dict[int, float]:
    """Smooth the counts of one Markov chain into log probabilities by transition."""
    codes = [ord(character) for character in TOKEN_CHARACTERS]
    logs = {}
    for state in (0, *codes):
        steps = [state * _N_CODES + code for code in codes]
        total = sum(counts.get(step, 0) + _SMOOTHING for step in steps)
        for step in steps:
            seen = (counts.get(step, 0) + _SMOOTHING) / total
            logs[step] = math.log(
                (1 - _UNIFORM_WEIGHT) * seen + _UNIFORM_WEIGHT / len(codes)
            )
    return logs


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_log_ratio: float = 10.0,
) -> DataFrame:
    """Add ``secrets``: the spans (kind, start, end) of each whole text, by start and then kind.

    Positions count code points from 0 and ends are exclusive. A span of kind ``assign`` covers the
    name and the value. One of kind ``random`` is a token of at least ``min_length`` characters that
    reaches ``min_log_ratio`` and lies inside no other span. Null and empty texts have no spans,
    repeated rows get the same, and an empty table stays empty.
    """

    def is_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def looks_random(match: Column) -> Column:
        return model.log_ratio(match) >= min_log_ratio

    text = text_or_empty()
    token = f"(?<!{_TOKEN_CHAR_CLASS}){_TOKEN_CHAR_CLASS}{{{min_length},}}={{0,2}}"
    found = concat(
        F.filter(
            _find_match_spans(text, _ASSIGNMENT_PATTERN, "assign"),
            lambda span: is_long_value(span.match),
        ),
        _find_match_spans(text, _ACCESS_KEY_PATTERN, "access"),
        _find_match_spans(text, _HEX_PATTERN, "hex"),
        F.filter(
            _find_match_spans(text, token, "random"),
            lambda span: looks_random(span.match),
        ),
    )
    spans = transform(
        _drop_covered_tokens(found),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", spans)


def _find_match_spans(text: Column, pattern: str, kind: str) -> Column:
    """The leftmost matches of a pattern, placed by adding up their lengths and the gaps between."""

    def span(match: Column, end: Column) -> Column:
        return struct(
            (end - length(match)).alias("start"),
            lit(KINDS.index(kind)).alias("kind_no"),
            end.alias("end"),
            lit(kind).alias("kind"),
            match.alias("match"),
        )

    def placed(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        steps = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        spans = zip_with(matches, prefix_scan(steps), span)
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), placed)


def _running_max_ends(spans: Column) -> Column:
    """For spans in order of their starts, the furthest end up to and including each."""
    return prefix_scan(transform(spans, lambda span: span.end), greatest)


def _drop_covered_tokens(found: Column) -> Column:
    """Sort spans, and drop the random tokens that an earlier span covers."""

    def uncovered(spans: Column, reaches: Column) -> Column:
        return F.filter(
            spans,
            lambda span, at: (span.kind != "random")
            | (span.end > element_or_zero(reaches, at - 1)),
        )

    return let(
        sort_array(found),
        lambda spans: let(
            _running_max_ends(spans), lambda reaches: uncovered(spans, reaches)
        ),
    )


def redact(scanned: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace each stretch of ``text`` that ``secrets`` covers. Other texts, and nulls, stay."""
    spans = col("secrets")

    def rebuilt(characters: Column, reaches: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def up_to(span: Column, at: Column) -> Column:
            covered = element_or_zero(reaches, at - 1)
            opens_stretch = (at == 0) | (span.start > covered)
            return when(
                opens_stretch, concat(between(covered, span.start), lit(placeholder))
            )

        rest = between(element_at(reaches, -1), size(characters))
        return concat(array_join(transform(spans, up_to), ""), rest)

    # A substring walks the text from its start, so many spans are cut from an array instead.
    redacted = let(
        regexp_extract_all("text", lit("(?s)."), 0),
        lambda characters: let(
            _running_max_ends(spans), lambda reaches: rebuilt(characters, reaches)
        ),
    )
    return scanned.withColumn(
        "text", when(size(spans) > 0, redacted).otherwise(col("text"))
    )
