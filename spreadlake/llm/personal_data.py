"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned twice with the same rules: once as is, and once after transducers have normalized
escapes, homoglyphs, irregular spacing, spelled-out digits and at/dot obfuscation. Matches found only in the
second pass are mapped back to source offsets. Both passes run in linear time, and no shuffle is needed.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlake.llm.corpus import normalized_text, with_arrow_columns
from spreadlake.llm.deobfuscation import DeobfuscatedText

KINDS = ("email", "ip", "card", "phone")
FINDINGS_SCHEMA = "personal_data ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, value: STRING, disguised: BOOLEAN>>"

_LOCAL_PART_CHARS = frozenset(ascii_letters + digits + "._%+-")
_AT_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    disguised: bool


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning backwards from each `@` to avoid trying every start position in a long word."""
    last_end = 0
    for host in _AT_HOST.finditer(text):
        start = host.start()
        while start > last_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < host.start():
            last_end = host.end()
            yield start, last_end


def _is_ip(written: str) -> bool:
    octets = (octet.lstrip("0") for octet in written.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(written: str) -> bool:
    card_digits = _NOT_DIGITS.sub("", written)
    weighted = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(card_digits))
    )
    return (
        14 <= len(card_digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


def _is_phone(written: str) -> bool:
    return 10 <= len(_NOT_DIGITS.sub("", written)) <= 15


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind. A match that fails validation is not retried."""
    yield from (("email", *span) for span in _find_email_spans(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_pii_in_text(text: str) -> list[Finding]:
    """Return the plain and obfuscated identifiers in a text, sorted by start, kind and end."""
    matches = {
        (kind, start, end): (text[start:end], False)
        for kind, start, end in _find_identifiers(text)
    }
    deobfuscated = DeobfuscatedText(text)
    for kind, start, end in _find_identifiers(deobfuscated.text):
        matches.setdefault(
            (kind, *deobfuscated.source_span(start, end)),
            (deobfuscated.text[start:end], True),
        )
    findings = (Finding(*span, *details) for span, details in matches.items())
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _redact_text(text: str, findings: list[Finding]) -> str:
    segments, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            segments += text[cursor : finding.start], f"<{finding.kind.upper()}>"
        cursor = max(cursor, finding.end)
    return "".join([*segments, text[cursor:]])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add `personal_data`, an array with each identifier's `kind`, `start`, `end`, `value` and `disguised`.

    Offsets are end-exclusive code point positions in the source text. For obfuscated identifiers, `value`
    is the deobfuscated form. An email needs a dot in its host, an IP address four octets of at most 255, a
    card number 14 to 19 digits that pass the Luhn check, and a phone number a leading plus and 10 to 15 digits.

    Findings may overlap, and a plain match is reported even if a longer obfuscated match contains it. Ties
    on start are ordered by kind as in `KINDS`, then by end. Null and empty texts get an empty array, long
    texts are scanned in full, rows are scanned independently, and other columns pass through.
    """

    def scan_batch(texts: pa.Array) -> dict:
        return {"personal_data": [find_pii_in_text(text) for text in texts.to_pylist()]}

    return with_arrow_columns(documents, scan_batch, FINDINGS_SCHEMA, normalized_text())


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each identifier in `text` with a placeholder such as `<EMAIL>`, and add the count as `n_redacted`.

    Overlapping findings are merged under the first one's placeholder. Null text stays null; other edge
    cases are handled as in `find_personal_data`.
    """

    def redact_batch(texts: pa.Array) -> dict:
        results = [(text, find_pii_in_text(text or "")) for text in texts.to_pylist()]
        return {
            "text": [
                text and _redact_text(text, findings) for text, findings in results
            ],
            "n_redacted": [len(findings) for _, findings in results],
        }

    return with_arrow_columns(
        documents,
        redact_batch,
        "text STRING, n_redacted BIGINT",
        F.make_valid_utf8("text"),
    )
