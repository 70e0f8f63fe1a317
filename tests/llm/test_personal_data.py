"""Test PII detection against reference regexes. All addresses, numbers and secrets here are synthetic."""

import hashlib
import random
import re

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    get_executed_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.personal_data import find_personal_data


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = [
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(match)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    )
    valid_spans = [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_DETECTORS[kind][1](match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def collect_detected_spans(spark, texts):
    return [
        spans
        for _, spans in sorted(
            collect_rows(
                find_personal_data(create_documents_df(spark, texts)), "doc_id", "spans"
            )
        )
    ]


def test_core_pii_types_match_reference_on_random_texts(spark):
    rng = random.Random(1)
    fragments = [*"@@..-+ _()a0\n\x00é🙂٣", "a@b.c", "1.2.3.4", "255", "256", "0001"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-9999"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(4000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4@a.b",
        "999.1.1.1.1",
        "1.2.3.4.5.6.7.8",
    ]
    texts += ["0" * 40 + "1.2.3.4", "9" * 30 + ".1.1.1"]
    for text, spans in zip(texts, collect_detected_spans(spark, texts), strict=True):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_DETECTORS
        ] == reference_spans(text), text


def test_additional_pii_types_depend_on_validators_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN GB82WEST12345698765433": [],
        "SSN: 219-09-9999": [("ssn", "219-09-9999", 0.75)],
        "part 219-09-9999": [],
        "SSN: 666-09-9999": [],
        "call (555) 010-9999": [("local_phone", "(555) 010-9999", 0.65)],
        "recall (555) 010-9999": [],
        "call +1 (555) 010-9999": [("phone", "+1 (555) 010-9999", 0.95)],
        'api_key = "a1b2c3d4e5f6g7h8"': [("secret", "a1b2c3d4e5f6g7h8", 0.65)],
        'colour = "a1b2c3d4e5f6g7h8"': [],
        "card 4111111111111111": [("card", "4111111111111111", 1.0)],
        "order 4111111111111111": [("card", "4111111111111111", 0.35)],
        "card 4111111111111112": [],
    }
    for (text, expected), spans in zip(
        cases.items(), collect_detected_spans(spark, list(cases))
    ):
        assert [
            (span.kind, text[span.start : span.end], span.score) for span in spans
        ] == expected


def test_iban_span_excludes_following_word(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "ES91 2100 0418 4502 0005 1332",
    ]
    ibans += ["PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00"]
    cases = [
        (iban, f"{iban} {suffix}")
        for iban in ibans
        for suffix in ("BIC ABCDEF12", "2500 EUR", "")
    ]
    for (iban, text), spans in zip(
        cases, collect_detected_spans(spark, [text for _, text in cases]), strict=True
    ):
        assert [
            text[span.start : span.end] for span in spans if span.kind == "iban"
        ] == [iban], text


def test_handles_long_runs_and_many_matches(spark):
    multi_match_text = "🙂 a@b.co 10.0.0.1 " * 10_000
    long_run_texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 100_000,
        "x@" + "a." * 100_000 + "a",
        "+1" + "(" * 200_000,
    ]
    *long_run_spans, multi_match_spans = collect_detected_spans(
        spark, [*long_run_texts, multi_match_text]
    )
    assert [[span[:3] for span in spans] for spans in long_run_spans] == [
        [],
        [],
        [],
        [("email", 0, 200_003)],
        [],
    ]
    assert [span[:3] for span in multi_match_spans] == reference_spans(multi_match_text)


def test_preserves_other_columns_and_duplicates_and_handles_empty_input(spark):
    result_df = find_personal_data(
        with_conflicting_columns(create_documents_df(spark, [(None, "a@b.co")] * 2))
    )
    assert (
        collect_rows(result_df, "doc_id", "spans.kind", "score")
        == [(None, ["email"], "own score")] * 2
    )
    assert find_personal_data(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_without_python_udfs_or_shuffle(
    spark, data_root
):
    expected = []
    for doc_id, text in read_sample_rows(data_root, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *(serialized_spans.count(kind) for kind in REFERENCE_DETECTORS),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    result_df = queries.personal_data_spans(spark, f"{data_root}/sf0.01")
    assert_no_python_udfs(result_df)
    assert "Exchange" not in get_executed_plan(result_df)
    assert_same_rows(result_df.drop("spans", "scores"), expected)
