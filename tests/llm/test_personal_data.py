"""Test that base PII spans match the reference regexes and learned patterns detect identifiers the rules miss.

All addresses, numbers and keys in this file are synthetic.
"""

import hashlib
import random
import re
import time

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tillcast.llm import queries
from tillcast.llm.identifiers import BASE_KINDS, find_base_spans, mentions
from tillcast.llm.personal_data import BootstrapSettings, find_personal_data, redact
from tillcast.sources.tables import load

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple[int, int, str]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        if kind == "card":
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (*m.span(), kind)
        for kind in REFERENCE_PATTERNS
        for m in re.finditer(REFERENCE_PATTERNS[kind], text)
        if is_valid(kind, m[0])
    ]
    return sorted(spans, key=lambda span: (span[0], BASE_KINDS.index(span[2])))


def test_base_spans_match_reference_regexes_on_fuzzed_text():
    rng = random.Random(0)
    parts = [
        *"@@...--+ ()aé٣\n0",
        "1",
        "25",
        "256",
        "0000",
        "4242",
        "+49 30",
        "a.b",
        "x@y.z",
        "1.2.",
        "4242 4242",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(16)))
        assert sorted(find_base_spans(text)) == sorted(reference_spans(text)), text
        seen_kinds.update(kind for *_, kind in find_base_spans(text))
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize("unit", ["1", "a", "a@", "1.", "+1", "1 ", "a-", "(", "a1"])
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    mentions(unit * 100_000 + "1x @ 1")
    assert time.process_time() - start_time < 10


def test_query_reports_base_spans_and_does_not_flag_clean_documents(spark, folders):
    detections = collect_by_id(queries.personal_data_spans(spark, folders["large"]))
    for row in load(spark, folders["large"], "documents").collect():
        expected_spans = (
            reference_spans(row.text) if re.search("[0-9@]", row.text) else []
        )
        base_spans = [f"{kind}:{start}:{end}" for start, end, kind in expected_spans]
        result, spans = detections[row.doc_id], list(
            filter(None, detections[row.doc_id].spans.split(","))
        )
        assert (
            result.base_sha256
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert list(result[1:5]) == [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_KINDS
        ]
        assert [span for span in spans if span in base_spans] == base_spans
        assert len(spans) - len(base_spans) <= len(
            re.findall('password=|"[0-9a-f]{40}"|AKIA', row.text, re.IGNORECASE)
        )
    assert any("secret:" in row.spans for row in detections.values())


def test_patterns_discover_unseen_identifiers_over_two_iterations(spark, as_if_large):
    texts = [f"{prose(n, 9)} tel: +49 30 5550{n:03d} {prose(-n, 9)}" for n in range(40)]
    texts += [f"tel: 030/5551{n:03d}\nrückruf unter 030/5551{n:03d}" for n in range(20)]
    texts += [f"{prose(n, 9)} order 77{n:04d} of 2024-01-{n:02d}" for n in range(1, 29)]
    texts += ["copied +49 30 5559999"] * 50 + [
        "copied 123456",
        "Bitte Rückruf unter 0171 555 0000.",
    ]
    df = documents(spark, texts)

    detections = collect_by_id(find_personal_data(df))
    (span,) = detections[len(texts) - 1].spans
    assert (texts[-1][span.start : span.end], span.kind, span.origin) == (
        "0171 555 0000",
        "phone",
        "pattern",
    )
    assert not any(detections[n].spans for n in [*range(60, 88), len(texts) - 2])
    assert not collect_by_id(
        find_personal_data(df, settings=BootstrapSettings(iterations=1))
    )[len(texts) - 1].spans


def test_redaction_with_custom_seeds_and_edge_case_rows(spark):
    seeds_df = spark.createDataFrame(
        [("staff", f"E-10{n:02d}") for n in range(12)], "kind string, value string"
    )
    cases = {f"badge E-10{n:02d} seen": "badge [STAFF] seen" for n in range(14)}
    cases |= {
        "😀 a@b.example, 10.0.0.1@c.example!": "😀 [EMAIL], [EMAIL]!",
        "4242 4242 4242 4242": "[CARD]",
    }
    cases |= {text: text for text in EDGE_CASE_TEXTS} | {
        f"{prose(0, 200_000)} 1.2.3.4": f"{prose(0, 200_000)} [IP]"
    }
    rows = [(n % 5 or None, text) for n, text in enumerate(cases)] * 2
    df = with_conflicting_columns(documents(spark, rows))
    redacted_df = redact(df, find_personal_data(df, seeds_df))
    assert redacted_df.dtypes == df.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(doc_id, cases[text]) for doc_id, text in rows],
    )


def test_high_confidence_pattern_detects_short_identifiers(spark):
    cases = {f"tel: +49 30 5550{n:03d}": "tel: [PHONE]" for n in range(20)}
    cases |= {
        "tel: 55123": "tel: [PHONE]",
        "tel: none": "tel: none",
        "page 12 of 55124": "page 12 of 55124",
    }
    df = documents(spark, list(cases))
    assert_same_rows(
        redact(df, find_personal_data(df)).select("doc_id", "text"),
        list(enumerate(cases.values())),
    )


def test_seeds_in_any_format_are_redacted_and_bootstrap_patterns(spark):
    values = [
        "E-1",
        "E-2",
        "77",
        "jdoe",
        "Zoë",
        "Ann Example",
        "#ab",
        "O'Test",
        "4 West",
        "k_m",
    ]
    seeds_df = spark.createDataFrame(
        [("staff", value) for value in [*values, "", None]], "kind string, value string"
    )
    cases = {f"badge {value}": "badge [STAFF]" for value in [*values, "E-104"]}
    cases |= {
        "ask jdoe, or Ann Example.": "ask [STAFF], or [STAFF].",
        "jdoe@b.example": "[EMAIL]",
    }
    cases |= {
        text: text
        for text in [
            "jdoes xjdoe",
            "Ann Examples",
            "road E-15",
            "badge holders",
            *EDGE_CASE_TEXTS,
        ]
    }
    df = documents(spark, list(cases))
    redacted_df = redact(df, find_personal_data(df, seeds_df))
    assert_same_rows(
        redacted_df.select("doc_id", "text"), list(enumerate(cases.values()))
    )
