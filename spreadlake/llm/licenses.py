"""Detect licence notices and SPDX identifier tags with a single Aho-Corasick automaton.

The automaton runs over tokenized text, so matching ignores case, punctuation and line breaks within
a phrase. The SPDX expression after a tag is parsed from the original text and evaluated.
"""

import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spreadlake.llm.arrays import sizes_to_bounds
from spreadlake.llm.corpus import normalized_text, with_arrow_columns
from spreadlake.llm.license_expressions import (
    MalformedExpression,
    evaluate,
    extract_leading_expression,
    extract_licenses,
    to_postfix,
)
from spreadlake.llm.words import ALPHANUMERIC, Words

SPDX_TAG = "spdx license identifier"
MALFORMED_TAG = "malformed-tag"
RIGHTS_RESERVED_PHRASE = "all rights reserved"

# Phrase-to-label mappings. The count and positions of base phrase matches are also reported separately.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    RIGHTS_RESERVED_PHRASE: "reserved",
}
# Aliases of the Creative Commons attribution licence, and common spellings of its restrictions.
_CC_BY_PHRASES = (
    "cc by",
    "cc attribution",
    "creative commons by",
    "creative commons attribution",
    "org licenses by",
)
_CC_RESTRICTIONS = {
    "cc-by-sa": ("sa", "sharealike", "share alike"),
    "cc-by-nd": (
        "nd",
        "noderivs",
        "no derivs",
        "noderivatives",
        "no derivatives",
        "no derivative works",
    ),
    "cc-by-nc": ("nc", "noncommercial", "non commercial"),
}
NOTICE_PHRASES = {
    **dict.fromkeys(_CC_BY_PHRASES[1:], "cc-by"),
    **{
        f"{name} {term}": label
        for name in _CC_BY_PHRASES
        for label, terms in _CC_RESTRICTIONS.items()
        for term in terms
    },
    "cc0": "cc0",
    "released into the public domain": "unlicense",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
}

# Permissiveness of each licence family, from 0 (most restrictive) to 1 (most permissive).
_PERMISSIVENESS_SCORES = {
    **dict.fromkeys(["cc0", "unlicense", "0bsd"], 1.0),
    **dict.fromkeys(["mit", "apache", "bsd", "isc", "zlib", "cc-by"], 0.9),
    **dict.fromkeys(["mpl", "epl", "lgpl"], 0.6),
    **dict.fromkeys(["gpl", "cc-by-sa"], 0.4),
    "agpl": 0.3,
    **dict.fromkeys(["cc-by-nc", "cc-by-nd"], 0.1),
    "reserved": 0.0,
}
_EXCEPTION_SCORES = dict.fromkeys(
    ["classpath-exception", "gcc-exception", "llvm-exception", "linux-syscall-note"],
    0.6,
)

# Many open-source copyright lines end in "All rights reserved", so a licence grant within this many words overrides it.
_NOTICE_WORDS = 25

_NORMALIZATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
).lower()
_EXPRESSION = re.compile(rb"[ \t]*:?([A-Za-z0-9.+:() \t-]*)")
_SCAN_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, expressions array<string>"
)


@dataclass(frozen=True)
class LicensePolicy:
    """Permissiveness scores for licences and exceptions; `unknown` applies to unlisted or missing licences."""

    freedom: Mapping[str, float] = field(default_factory=_PERMISSIVENESS_SCORES.copy)
    exceptions: Mapping[str, float] = field(default_factory=_EXCEPTION_SCORES.copy)
    unknown: float = 0.5

    def label_of(self, identifier: str) -> str:
        """Return the licence family of an identifier such as `gpl-3.0-only`, or the identifier if none matches."""
        return _longest_prefix(identifier, self.freedom) or identifier

    def freedom_of(self, identifier: str) -> float:
        return self.freedom.get(self.label_of(identifier), self.unknown)

    def granted_by(self, exception: str) -> float:
        return self.exceptions.get(_longest_prefix(exception, self.exceptions), 0.0)


def _longest_prefix(identifier: str, prefixes: Mapping[str, float]) -> str | None:
    matching = (
        prefix
        for prefix in prefixes
        if f"{identifier.rstrip('+')}-".startswith(f"{prefix}-")
    )
    return max(matching, key=len, default=None)


class _PhraseMatch(NamedTuple):
    first: int
    last: int
    phrase: str


def _find_phrases(words: Words) -> dict[int, list[_PhraseMatch]]:
    """Return phrase matches by text index, sorted by start word, then longest first. Omit texts with no match."""
    automaton = ahocorasick.Automaton()
    for phrase in (SPDX_TAG, *BASE_PHRASES, *NOTICE_PHRASES):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    normalized = np.frombuffer(words.data.translate(_NORMALIZATION_TABLE), np.uint8)
    in_word = normalized != ord(" ")
    haystack = b" " + normalized[in_word | np.roll(in_word, 1)].tobytes()
    space_offsets = sizes_to_bounds(words.ends - words.starts + 1)
    matches_by_text = defaultdict(list)
    for end, phrase in automaton.iter(haystack.decode("latin-1")):
        last = int(np.searchsorted(space_offsets, end)) - 1
        first = last - phrase.count(" ")
        text_idx = int(np.searchsorted(words.bounds, first, "right")) - 1
        if last < words.bounds[text_idx + 1]:
            matches_by_text[text_idx].append(_PhraseMatch(first, last, phrase))
    return {
        text_idx: sorted(matches, key=lambda m: (m.first, -m.last))
        for text_idx, matches in matches_by_text.items()
    }


def _score_text(
    words: Words, text_idx: int, matches: list[_PhraseMatch], policy: LicensePolicy
) -> dict:
    """Return the scan result for one text. A phrase nested in a longer one is labelled but not scored."""
    base_matches = [match for match in matches if match.phrase in BASE_PHRASES]
    base_labels = {BASE_PHRASES[match.phrase] for match in base_matches}
    labels = set(base_labels)
    scores = {}
    expressions = []
    max_end = -1

    tags = [match for match in matches if match.phrase == SPDX_TAG]
    limits = [words.starts[tag.first] for tag in tags[1:]] + [len(words.data)]
    expression_words, grants = set(), []
    for tag, limit in zip(tags, limits):
        regex_match = _EXPRESSION.match(words.data, words.ends[tag.last], limit)
        raw_expression = extract_leading_expression(regex_match[1].decode())
        expressions.append(raw_expression.strip(" \t.-"))
        try:
            postfix = to_postfix(expressions[-1])
        except MalformedExpression:
            labels.add(MALFORMED_TAG)
            scores[tag] = policy.unknown
            continue
        labels.update(map(policy.label_of, extract_licenses(postfix)))
        scores[tag] = evaluate(postfix, policy.freedom_of, policy.granted_by)
        grants.append(tag)
        expression_words.update(
            range(
                tag.last,
                np.searchsorted(
                    words.starts, regex_match.start(1) + len(raw_expression)
                ),
            )
        )

    for match in matches:
        if label := BASE_PHRASES.get(match.phrase) or NOTICE_PHRASES.get(match.phrase):
            labels.add(label)
            if match.last > max_end and match.first not in expression_words:
                scores[match] = policy.freedom_of(label)
                grants += [match] * (match.phrase != RIGHTS_RESERVED_PHRASE)
            max_end = max(max_end, match.last)
    near_grant = {
        word
        for grant in grants
        for word in range(grant.first - _NOTICE_WORDS, grant.last + _NOTICE_WORDS)
    }
    effective_scores = (
        score
        for m, score in scores.items()
        if m.phrase != RIGHTS_RESERVED_PHRASE or m.first not in near_grant
    )
    positions = [match.first - int(words.bounds[text_idx]) for match in base_matches]
    return {
        "n_base": len(base_matches),
        "first_word": min(positions, default=None),
        "last_word": max(positions, default=None),
        "base_labels": ",".join(sorted(base_labels)),
        "labels": ",".join(sorted(labels)),
        "score": min(effective_scores, default=policy.unknown),
        "expressions": expressions,
    }


def _scan_batch(policy: LicensePolicy, texts: pa.Array) -> dict:
    words = Words(texts, ALPHANUMERIC)
    empty_result = _score_text(words, 0, [], policy)
    results = [empty_result] * len(texts)
    for text_idx, matches in _find_phrases(words).items():
        results[text_idx] = _score_text(words, text_idx, matches, policy)
    return {"n_words": words.counts} | {
        name: [result[name] for result in results] for name in empty_result
    }


def scan_licenses(
    documents: DataFrame, policy: LicensePolicy = LicensePolicy()
) -> DataFrame:
    """Scan each row's full text for licence statements and add the results as columns, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are case-folded.

    - `n_words`; `n_base`, `first_word`, `last_word`: the word count, the number of base phrase
      matches, and the zero-based word positions at which the first and last of those start.
    - `base_labels`, `labels`: the labels of the base phrases, and of all phrases and tags. Both are
      deduplicated, sorted and comma-separated.
    - `score`: the permissiveness of the most restrictive statement. "All rights reserved" is ignored
      within 25 words of a licence. `expressions`: each tag's SPDX expression, without trailing prose.

    A text with no statement, including a null or empty one, gets no labels, null positions and the
    policy's `unknown` score. An unparseable tag is labelled `malformed-tag` and scored as unknown.
    """
    return with_arrow_columns(
        documents, partial(_scan_batch, policy), _SCAN_SCHEMA, normalized_text()
    )
