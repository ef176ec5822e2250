"""Test detection and redaction of plain and obfuscated PII. All identifiers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from tests.compare import assert_same_rows
from tests.llm.corpus import create_documents_df, edge_case_documents, get_physical_plan
from wristflow.llm.deobfuscation import PII_PREFILTER_PATTERN, Deobfuscator
from wristflow.llm.identifiers import PII_TYPES, find_identifiers
from wristflow.llm.pii import detect_pii, find_pii_spans, redact_pii
from wristflow.llm.queries import personal_data
from wristflow.llm.tables import read_table

DEOBFUSCATE = Deobfuscator()
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_find_identifiers(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_sum = sum(digits[-1::-2]) + sum(
            2 * d - 9 * (d > 4) for d in digits[-2::-2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def text_strategy(*parts: str):
    return st.lists(st.sampled_from(parts), max_size=14).map("".join)


@given(text_strategy(" ", *"a @ . b.c 1 0 256 1.2. - + ( 4111 1111 é".split()))
@settings(deadline=None, max_examples=1500)
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == reference_find_identifiers(text)


@given(
    text_strategy(*"a| at | dot |[at]|(dot)|com|one |two|＠|.|\u200b|plus ".split("|"))
)
@settings(deadline=None, max_examples=1000)
def test_spans_are_in_bounds_and_prefilter_has_no_false_negatives(text):
    spans = find_pii_spans(text, DEOBFUSCATE)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)
    assert (
        not spans
        or pc.match_substring_regex(pa.scalar(text), PII_PREFILTER_PATTERN).as_py()
    )


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jane at example dot com"),
        ("email", "jane dot doe AT mail dot example DOT org"),
        ("email", "jane [at] example [dot] museum"),
        ("email", "jane(at)example.com"),
        ("email", "jane @ example.com"),
        ("email", "juana arroba example punto es"),
        ("email", "jаnе＠ехаmple．соm"),
        ("email", "ja\u200bne@\u200bexample.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("ip", "１９２．０．２．１"),
        ("card", "four one one one " + "one " * 11 + "one"),
        ("card", "4111 one-one-one-one 1111 1111"),
        ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
        ("phone", "plus one five five five, five five five, zero one two three"),
        ("phone", "+1 (555) five five five-0123"),
        ("phone", "+49 drei null 555 0123"),
    ],
)
def test_obfuscated_pii_span_maps_to_original_offsets(kind, disguised):
    prefix = "Sé\u200be \U0001f600 here: "
    spans = find_pii_spans(f"{prefix}{disguised}; thanks", DEOBFUSCATE)
    assert spans == [(kind, len(prefix), len(prefix) + len(disguised), True)]


@pytest.mark.parametrize(
    "text",
    [
        "We met at noon. Then one or two left at last.",
        "It is available at example.com today",
        "Look at the dot on the map",
        "one two three four five six seven eight nine",
        "Version 1.2.3 of 999.1.1.1 and 4111 1111 1111 1112",
        "Он сказал, что это не адрес",
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_pii_spans(text, DEOBFUSCATE) == []


def test_reports_overlapping_plain_and_obfuscated_spans():
    spans = find_pii_spans("jane dot doe@example.com", DEOBFUSCATE)
    assert spans == [("email", 0, 24, True), ("email", 9, 24, False)]


@pytest.mark.parametrize("unit", "a|1|1.|1 |+1 |a@| |a at |one |a dot ".split("|"))
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * 100_000, DEOBFUSCATE)
    assert time.process_time() - start_time < 5


def test_detection_and_redaction_handle_edge_case_rows(spark):
    pii_text = (
        "x " * 100_000 + "ann dot lee@example.com, 192.0.2.1 or +1 (555) 555-0123."
    )
    docs = create_documents_df(
        spark, [*edge_case_documents(), (1, pii_text)]
    ).withColumn("Spans", lit(1))
    detected_df = detect_pii(docs)
    assert "Exchange" not in get_physical_plan(detected_df)
    assert_same_rows(
        detected_df.select("doc_id", size("spans")),
        [(n, 0) for n, _ in edge_case_documents()] + [(1, 4)],
    )
    expected = [
        *edge_case_documents(),
        (1, "x " * 100_000 + "[EMAIL], [IP] or [PHONE]."),
    ]
    assert_same_rows(redact_pii(docs), [(*row, 1) for row in expected])
    assert detect_pii(docs.limit(0)).collect() == []


def test_personal_data_query_matches_reference_regexes(spark, data_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = reference_find_identifiers(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PII_TYPES)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        personal_data(spark, data_dir), [build_expected_row(*row) for row in rows]
    )


def test_bare_at_before_plain_domain_requires_another_obfuscation_signal(spark):
    # These addresses are synthetic.
    obfuscated = [
        "ann AT example.com",
        "ann dot lee at example.com",
        "ann[dot]lee at example.com",
        "ann at mail dot example.com",
    ]
    non_pii = [
        "look at example.com",
        "VISIT US AT example.com",
        "ROOM B AT EXAMPLE.COM",
        "the main point made at example.com",
        "meet AT noon.Then leave",
    ]
    texts = [f"Write: {text}, thanks" for text in obfuscated + non_pii]
    redacted = dict(redact_pii(create_documents_df(spark, enumerate(texts))).collect())
    expected = ["Write: [EMAIL], thanks"] * len(obfuscated) + texts[len(obfuscated) :]
    assert redacted == dict(enumerate(expected))
