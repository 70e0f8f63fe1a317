"""PII detection: regexes find candidate spans, validators check them, and context keywords adjust their scores.

Uses only built-in Spark functions and processes each row independently. The patterns use possessive quantifiers
and match only from the start of a run, so they take linear time and long alphanumeric runs cannot overflow the stack.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tillhouse.llm.arrays import bind, running_offsets
from tillhouse.llm.documents import text_or_empty

_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.35, 0.3
# Keywords suggesting that a match is a non-personal identifier or placeholder data.
_NEGATIVE_CONTEXT_WORDS = (
    "dummy|example|invoice|isbn|order|sample|serial|sku|tracking|version"
)
# The match delimiter, and the character that first replaces any delimiters already in the text.
_MARK, _UNMARKED = "\x00", "\x01"
# Country codes by IBAN length. These IBANs end in a full group of four, so only the length identifies their end.
_WHOLE_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}


class Detector(NamedTuple):
    """Detection rules for one type of PII.

    Attributes:
        clue: cheap prefilter regex; texts that do not match it are skipped.
        pattern: regex that finds non-overlapping candidate spans from left to right.
        is_valid: validates a match. Invalid matches are dropped, and their substrings are not retried.
        score: base score of a valid match, before context adjustments.
        supporting_words: regex alternation of keywords that raise the score when found nearby.
        certain: whether valid matches are reported regardless of score.
    """

    kind: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting_words: str
    certain: bool = False


def passes_luhn(digits: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.split(reverse(digits), "").cast("array<int>")
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN checksum: move the first four characters to the end, map A-Z to 10-35, and check mod 97 is 1."""
    characters = F.split(concat(substr(iban, lit(5)), left(iban, lit(4))), "")
    values = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _iban_pattern() -> str:
    group = r"(?:\x20?[A-Z0-9]{4})"
    by_country = (
        f"(?<=(?:{codes})..){group}{{{length // 4 - 1}}}"
        for length, codes in _WHOLE_GROUP_IBANS.items()
    )
    bban_pattern = "|".join([*by_country, group + r"{2,7}(?:\x20?[A-Z0-9]{1,3})?"])
    return f"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9][0-9](?:{bban_pattern})(?![A-Za-z0-9])"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    return bind(
        _extract_digits(match),
        lambda digits: F.length(digits).between(14, 19) & passes_luhn(digits),
    )


def _is_ip_address(match: Column) -> Column:
    return forall(
        F.split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


DETECTORS = (
    Detector(
        kind="email",
        clue="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=isnotnull,
        score=0.8,
        supporting_words="contact|e-?mail|mailto|write",
        certain=True,
    ),
    Detector(
        kind="ip",
        clue="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        is_valid=_is_ip_address,
        score=0.6,
        supporting_words="address|client|host|ip|login|server",
        certain=True,
    ),
    Detector(
        kind="card",
        clue="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        is_valid=_is_card_number,
        score=0.65,
        supporting_words="amex|card|credit|debit|mastercard|visa",
        certain=True,
    ),
    Detector(
        kind="phone",
        clue="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        is_valid=lambda match: F.length(_extract_digits(match)).between(10, 15),
        score=0.6,
        supporting_words="call|fax|mobile|phone|tel",
        certain=True,
    ),
    Detector(
        kind="iban",
        clue="[0-9]",
        pattern=_iban_pattern(),
        is_valid=lambda match: passes_mod_97(replace(match, lit(" "))),
        score=0.8,
        supporting_words="account|bank|iban|transfer",
    ),
    Detector(
        kind="ssn",
        clue="[0-9]",
        pattern=r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        is_valid=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        score=0.4,
        supporting_words="social security|ssn|taxpayer",
    ),
    Detector(
        kind="local_phone",
        clue="[0-9]",
        pattern=r"(?=[(\d])(?<![\d+][\x20.-]?)(?:\(\d{3}\)\x20?|\d{3}[\x20.-])\d{3}[\x20.-]\d{4}(?!\d)",
        is_valid=lambda match: _extract_digits(match).rlike("^[2-9]"),
        score=0.3,
        supporting_words="call|fax|mobile|phone|tel",
    ),
    Detector(
        kind="secret",
        clue="[=:]",
        pattern=r"""(?<=[=:][\x20"']{0,2})[A-Za-z0-9_][A-Za-z0-9_+/-]{11,}+""",
        is_valid=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        score=0.3,
        supporting_words="apikey|key|passwd|password|secret|token",
    ),
)


def find_personal_data(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start, then by
    detector order; spans of different kinds may overlap. Scores range from 0 to 1, and spans below
    ``min_score`` are dropped unless their detector sets ``certain``. Null or empty texts have no spans, and long
    texts are not truncated. Rows are processed independently, with no shuffle or deduplication. Other columns
    are preserved, but an existing ``spans`` column is overwritten.
    """

    def detect_all_spans(text: Column) -> Column:
        by_prefilter: dict[str, list[Column]] = {}
        for rank, detector in enumerate(detectors):
            by_prefilter.setdefault(detector.clue, []).append(
                _detect_spans(text, detector, rank, min_score)
            )
        matches = (
            when(text.rlike(regex), concat(*spans)).otherwise(array())
            for regex, spans in by_prefilter.items()
        )
        return transform(sort_array(concat(*matches)), lambda ranked: ranked.span)

    return docs.withColumn(
        "spans",
        bind(replace(text_or_empty(), lit(_MARK), lit(_UNMARKED)), detect_all_spans),
    )


def _detect_spans(
    text: Column, detector: Detector, rank: int, min_score: float
) -> Column:
    """Return one detector's spans, each wrapped in a struct whose leading fields are the sort keys."""

    def get_valid_spans(segments: Column, offsets: Column) -> Column:
        def build_span(i: Column) -> Column:
            start = offsets[i].alias("start")
            end = offsets[i + 1].alias("end")
            score = _score_context(segments[i - 1], segments[i + 1], detector).alias(
                "score"
            )
            span = struct(lit(detector.kind).alias("kind"), start, end, score)
            return struct(start, lit(rank).alias("rank"), span.alias("span"))

        indices = sequence(lit(0), size(segments) - 1)
        spans = transform(
            F.filter(
                indices, lambda i: when(i % 2 == 1, detector.is_valid(segments[i]))
            ),
            build_span,
        )
        return (
            spans
            if detector.certain
            else F.filter(spans, lambda ranked: ranked.span.score >= min_score)
        )

    # Segments alternate between non-matches and matches, so their cumulative lengths give the match offsets.
    split = F.split(regexp_replace(text, detector.pattern, f"{_MARK}$0{_MARK}"), _MARK)
    return bind(
        split,
        lambda segments: bind(
            _starts(segments), lambda offsets: get_valid_spans(segments, offsets)
        ),
    )


def _starts(segments: Column) -> Column:
    return running_offsets(transform(segments, lambda segment: F.length(segment)))


def _score_context(before: Column, after: Column, detector: Detector) -> Column:
    """Score a match using the keywords on either side, stopping at adjacent matches of the same pattern."""
    context_size = lit(_CONTEXT_CHARACTERS)
    context = concat_ws(" ", right(before, context_size), left(after, context_size))

    def weight(keywords: str, amount: float) -> Column:
        return when(
            context.rlike(rf"(?i)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})"), amount
        ).otherwise(0.0)

    score = (
        detector.score
        + weight(detector.supporting_words, _SUPPORT)
        - weight(_NEGATIVE_CONTEXT_WORDS, _DOUBT)
    )
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 2)
