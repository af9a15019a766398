"""Test PII detection against reference regular expressions and obfuscated examples.

All addresses, card numbers and phone numbers here are synthetic.
"""

import hashlib
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spreadlake.llm import queries
from spreadlake.llm.deobfuscation import DeobfuscatedText, Transducer
from spreadlake.llm.personal_data import (
    KINDS,
    find_personal_data,
    find_pii_in_text,
    redact_personal_data,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DIGIT_WORDS = "zero one two three four five six seven eight nine".split()


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(character) for character in candidate if character.isdigit()]
    luhn = sum(digits[::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def brute_force(text: str) -> list[tuple]:
    matches = (
        (kind, match) for kind in KINDS for match in re.finditer(PATTERNS[kind], text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FUZZ_FRAGMENTS = [*"a_@.. -+()0259é\n", "b.c", "256", "007.", " at ", "one"]
FUZZ_FRAGMENTS += [
    "&#64;",
    "&#1;",
    "%20",
    "_at_",
    "DOTcom",
    "double ",
    "10.0.0.1",
    "4111 1111 1111 1111",
    "+1 555 010 0199",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_findings_match_reference_patterns(text):
    findings = find_pii_in_text(text)
    assert [
        finding[:3] for finding in findings if not finding.disguised
    ] == brute_force(text)
    assert all(0 <= finding.start < finding.end <= len(text) for finding in findings)
    assert len({finding[:3] for finding in findings}) == len(findings)


@settings(deadline=None)
@given(st.text("abcx", max_size=30))
def test_source_spans_through_cascade_match_per_character_offset_map(text):
    rules = [{"ab": "c", "x": "", "c": "bbx"}, {"bb": "aaa", "xc": "x", "a": ""}]
    cascade = [
        Transducer(re.compile("|".join(rule)), rule.__getitem__) for rule in rules
    ]
    current, source_spans = text, [(i, i + 1) for i in range(len(text))]
    for rule in rules:
        outputs = [
            (rule.get(match[0], match[0]), match)
            for match in re.finditer("|".join([*rule, "."]), current)
        ]
        source_spans = [
            (source_spans[match.start()][0], source_spans[match.end() - 1][1])
            for out, match in outputs
            for _ in out
        ]
        current = "".join(out for out, _ in outputs)
    deobfuscated = DeobfuscatedText(text, cascade)
    assert deobfuscated.text == current
    assert [
        deobfuscated.source_span(i, i + 1) for i in range(len(current))
    ] == source_spans


@pytest.mark.parametrize(
    ("written", "kind", "value"),
    [
        ("jo [at] example [dot] com", "email", "jo@example.com"),
        ("Jo(AT)mail{.}example<dot>museum", "email", "jo@mail.example.museum"),
        (
            "jo dot doe at mail dot example dot co dot uk",
            "email",
            "jo.doe@mail.example.co.uk",
        ),
        ("jo.doe at example.org", "email", "jo.doe@example.org"),
        ("jo @ example . com", "email", "jo@example.com"),
        ("jo@example dot net", "email", "jo@example.net"),
        ("ana arroba ejemplo punto es", "email", "ana@ejemplo.es"),
        ("ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ", "email", "jo@example.com"),
        ("jо@ехаmрlе.соm", "email", "jo@example.com"),
        ("oﬃce\u200b@exam\u00adple\u2060.com", "email", "office@example.com"),
        ("192[.]0[.]2[.]17", "ip", "192.0.2.17"),
        ("192 dot 0 dot 2 dot 17", "ip", "192.0.2.17"),
        ("one nine two dot zero dot two dot one seven", "ip", "192.0.2.17"),
        ("١٩٢.٠.٢.١٧", "ip", "192.0.2.17"),
        ("𝟒𝟏𝟏𝟏 ①①①①–1111‑1111", "card", "4111 1111-1111-1111"),
        ("4lll 1I11 1111 1111", "card", "4111 1111 1111 1111"),
        ("four one one one 1111 1111 one-one-one-one", "card", "4111 1111 1111 1111"),
        ("4111 1one11 1111 111one", "card", "4111 1111 1111 1111"),
        (
            "plus one five five five, oh one oh, zero one nine nine",
            "phone",
            "+15550100199",
        ),
        ("+49 drei null fünf fünf FÜNF null eins zwei", "phone", "+49 30555012"),
        ("＋1 (555) O1O-O199", "phone", "+1 (555) 010-0199"),
        ("&#106;&#x43E;&commat;example&period;co&#X6d;", "email", "jo@example.com"),
        ("jo%40example%2Ecom", "email", "jo@example.com"),
        ("%2B1%20555&nbsp;010%200199", "phone", "+1 555 010 0199"),
        ("joATexampleDOTcom", "email", "jo@example.com"),
        (
            "jo_dot_doe_AT_mail_dot_example_dot_co_dot_uk",
            "email",
            "jo.doe@mail.example.co.uk",
        ),
        ("jo-at-my-example-dot-org", "email", "jo@my-example.org"),
        ("j o . d @ e x a m p l e . c o m", "email", "jo.d@example.com"),
        ("jo\tat\r\nexample  dot\ncom", "email", "jo@example.com"),
        (
            "plus double four double-seven double oh nine triple oh one two",
            "phone",
            "+447700900012",
        ),
        ("4111.1111.1111.1111", "card", "4111 1111 1111 1111"),
        ("4111 / 1111 / 1111 / 111l", "card", "4111 1111 1111 1111"),
    ],
)
def test_obfuscated_pii_maps_to_source_span(written, kind, value):
    prefix = "Straße ﬁ 🙂 e\u0301\u200b: "
    span = len(prefix), len(prefix + written)
    assert find_pii_in_text(f"{prefix}{written}; thanks") == [
        (kind, *span, value, True)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Have a look at example.com, we arrive at nine on the dot today.",
        "She stared at the dot in silence. At that point com was a mere suffix.",
        "one two three four five six seven eight nine, version 1.2.3 at noon",
        "order one 111111111111117 and 411111111111111 one more time",
        "See /a-look-at-the-dot-com-bubble, GREATBIGDOTCOM and created_at_utc &amp; 30%40 &#0; &#xD800; &#9999999;",
        "In 2001/2002/2003/2006 they won a double six, and bought 3 @ 1 . 5 0 each.",
        "Привет, это обычный текст. Καλημέρα σας. 今日は晴れです。",
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_pii_in_text(text) == []


def test_detects_randomly_mixed_obfuscations():
    rng = random.Random(5)

    def obfuscate(character: str) -> str:
        variants = [character, chr(ord(character) + 0xFEE0)]
        variants += {
            "@": [" [at] ", "(at)"],
            ".": [" (dot) ", "[.]"],
            "a": ["а"],
            "e": ["е"],
        }.get(character, [])
        return rng.choice(variants)

    for seed in range(200):
        kind, value = rng.choice(
            [
                ("email", "sam.lee@example.org"),
                ("ip", "203.0.113.9"),
                ("card", "4" + "1" * 15),
            ]
        )
        obfuscated = rng.choice(["", "\u200b"]).join(map(obfuscate, value))
        if kind == "card" and seed % 2:
            obfuscated = " ".join(DIGIT_WORDS[int(digit)] for digit in value)
        prefix = generate_text(seed, 30) + "; "
        findings = [
            finding[:4]
            for finding in find_pii_in_text(
                f"{prefix}{obfuscated}; {generate_text(seed + 1, 30)}"
            )
        ]
        assert (kind, len(prefix), len(prefix + obfuscated), value) in findings


def test_reports_plain_finding_nested_in_obfuscated_finding():
    assert find_pii_in_text("müller@example.de") == [
        ("email", 0, 17, "muller@example.de", True),
        ("email", 2, 17, "ller@example.de", False),
    ]


@pytest.mark.parametrize(
    "text",
    ["jo_at_home_dot_com@example.com", "4111-1111-1111-1111", "4111 1111 1111 1111"],
)
def test_plain_identifier_that_looks_obfuscated_is_reported_once(text):
    assert [finding[1:] for finding in find_pii_in_text(text)] == [
        (0, len(text), text, False)
    ]


REPEAT_UNITS = [
    "a",
    "1",
    "1.",
    "1 ",
    "+1",
    "a@",
    "@a.",
    "o",
    "one ",
    "a dot ",
    "a at b dot ",
    "a at ",
    "é",
]
REPEAT_UNITS += [
    "&#",
    "%40",
    "aAT",
    "aDOT",
    "a-at-a-dot-",
    "a ",
    "a @ ",
    " ",
    "a\nat\n",
    "double one ",
    "4111.",
]


@pytest.mark.parametrize("unit", REPEAT_UNITS)
def test_search_time_is_subquadratic_on_repetitive_input(unit):
    def measure_cpu_seconds(n_units: int) -> float:
        start = time.process_time()
        find_pii_in_text(unit * n_units)
        return time.process_time() - start

    assert measure_cpu_seconds(100_000) < 40 * measure_cpu_seconds(10_000) + 0.5


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_text = generate_text(1, 300_000) + " jo [at] example.com"
    rows = [*EDGE_CASE_ROWS, (1, long_text), (2, "+4111111111111111;10.0.0.1@a.b")]
    result_df = find_personal_data(
        with_conflicting_columns(
            make_documents_df(spark, rows), "personal_data", "kind"
        )
    )
    assert (
        result_df.columns.count("personal_data") == 1
        and result_df.first()["an.odd name"] == "extra"
    )
    assert sort_rows(result_df.select("doc_id", "text").collect()) == sort_rows(rows)
    spans = {
        row.doc_id: [finding[:3] for finding in row.personal_data]
        for row in result_df.collect()
        if row.personal_data
    }
    assert spans == {
        1: [("email", len(long_text) - 19, len(long_text))],
        2: [("card", 1, 17), ("email", 18, 30), ("ip", 18, 26)],
    }
    assert (
        find_personal_data(make_documents_df(spark, [])).select("personal_data").count()
        == 0
    )


def test_redaction_removes_all_detectable_pii(spark):
    rows = [
        (1, "Mail müller@example.de or jo at example dot com."),
        (2, "é 10.0.0.1@a.b, +1 555 010 0199!"),
        *EDGE_CASE_ROWS,
    ]
    redacted_df = redact_personal_data(
        with_conflicting_columns(make_documents_df(spark, rows), "n_redacted")
    )
    expected = [
        (1, "Mail <EMAIL> or <EMAIL>.", 3),
        (2, "é <EMAIL>, <PHONE>!", 3),
        *((*row, 0) for row in EDGE_CASE_ROWS),
    ]
    assert sort_rows(
        redacted_df.select("doc_id", "text", "n_redacted").collect()
    ) == sort_rows(expected)
    assert find_personal_data(redacted_df).filter("size(personal_data) > 0").isEmpty()
    assert redact_personal_data(make_documents_df(spark, [])).isEmpty()


def test_query_hashes_plain_spans_and_lists_all_spans(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = brute_force(texts[row.doc_id] or "")
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in formatted_spans
        ] == formatted_spans
