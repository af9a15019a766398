import random
import re

import pytest

from spreadlake.llm.license_expressions import (
    MalformedExpression,
    evaluate,
    extract_licenses,
    to_postfix,
)
from spreadlake.llm.licenses import (
    BASE_PHRASES,
    NOTICE_PHRASES,
    LicensePolicy,
    scan_licenses,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "expression, postfix, value",
    [
        ("MIT", "mit", 0.9),
        ("GPL-2.0+ OR MIT AND CC-BY-NC-4.0", "gpl-2.0+ mit cc-by-nc-4.0 and or", 0.4),
        ("(GPL-2.0 or MIT) and MPL-2.0", "gpl-2.0 mit or mpl-2.0 and", 0.6),
        (
            "MIT AND GPL-2.0 WITH Classpath-exception-2.0",
            "mit gpl-2.0 classpath-exception-2.0 with and",
            0.6,
        ),
        ("GPL-3.0 WITH Made-up-exception", "gpl-3.0 made-up-exception with", 0.4),
        (
            "((LicenseRef-own)) OR AGPL-3.0 OR CC0-1.0",
            "licenseref-own agpl-3.0 or cc0-1.0 or",
            1.0,
        ),
    ],
)
def test_expressions_respect_precedence_and_parentheses(expression, postfix, value):
    parsed = to_postfix(expression)
    policy = LicensePolicy()
    assert parsed == postfix.split()
    assert evaluate(parsed, policy.freedom_of, policy.granted_by) == value
    assert not any("exception" in name for name in extract_licenses(parsed))


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "MIT OR",
        "AND MIT",
        "MIT ISC",
        "(MIT",
        "MIT)",
        "()",
        "(MIT) WITH x",
        "MIT WITH (x)",
        "MIT WITH x WITH y",
    ],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(MalformedExpression):
        to_postfix(expression)


def brute_force(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    positions = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_base_phrases_match_brute_force_and_do_not_span_documents(spark):
    rows = [
        (1, "CC BY cc-by, cc_by;CC\n\nBY"),
        (2, "acc by cc byé cc bye cc by all rights"),
        (3, "reserved. GNU General  Public License"),
        (4, generate_text(4, 50_000) + " all rights reserved"),
        *EDGE_CASE_ROWS,
    ]
    result_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows), "labels").coalesce(1)
    )
    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
    assert sort_rows(result_df.select(columns).collect()) == sort_rows(
        brute_force(*row) for row in rows
    )


def test_notices_and_spdx_tags_yield_labels_and_most_restrictive_score(spark):
    cases = [
        (None, "", 0.5),
        ("Released under the MIT License.", "mit", 0.9),
        ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc", 0.1),
        ("GNU Lesser General Public License", "gpl,lgpl", 0.6),
        (
            f"Apache License 2.0\n{generate_text(1, 30)}\nAll rights reserved.",
            "apache,reserved",
            0.0,
        ),
        (
            "(c) A Body. All rights reserved.\nRedistribution and use in source and binary forms",
            "bsd,reserved",
            0.9,
        ),
        (
            "All rights reserved. SPDX-License-Identifier: (",
            "malformed-tag,reserved",
            0.0,
        ),
        ("Creative Commons Attribution-NoDerivs 3.0", "cc-by,cc-by-nd", 0.1),
        ("Creative Commons Attribution-Non-Commercial", "cc-by,cc-by-nc", 0.1),
        ("Creative Commons Attribution-Share Alike", "cc-by,cc-by-sa", 0.4),
        ("creativecommons.org/licenses/by-nc-sa/4.0", "cc-by,cc-by-nc", 0.1),
        (
            "SPDX-License-Identifier: AGPL-3.0-only. And see the file COPYING.",
            "agpl",
            0.3,
        ),
        (
            "SPDX-License-Identifier: (MIT OR ISC) images under CC BY-ND",
            "cc-by,cc-by-nd,isc,mit",
            0.1,
        ),
        (
            "/* SPDX-License-Identifier: (CC-BY-NC-4.0 OR MIT) */\nmore",
            "cc-by,cc-by-nc,mit",
            0.9,
        ),
        (
            "<!-- SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note -->",
            "gpl",
            0.6,
        ),
        (
            "SPDX-License-Identifier: MIT SPDX-License-Identifier: AGPL-3.0.",
            "agpl,mit",
            0.3,
        ),
        ("SPDX-License-Identifier: MIT OR\nISC", "malformed-tag", 0.5),
    ]
    result_df = scan_licenses(
        make_documents_df(
            spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
        )
    ).orderBy("doc_id")
    assert [
        tuple(row) for row in result_df.select("text", "labels", "score").collect()
    ] == cases


def brute_force_labels_and_score(text):
    """Compute the expected labels and score by checking every phrase at every word position."""
    words = re.findall("[a-z0-9]+", text.lower())
    phrases = BASE_PHRASES | NOTICE_PHRASES
    labels_by_span = {
        (start, start + phrase.count(" ")): label
        for phrase, label in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    outermost_spans = [
        span
        for span in labels_by_span
        if sum(first <= span[0] and span[1] <= last for first, last in labels_by_span)
        == 1
    ]
    grant_spans = [
        span for span in outermost_spans if labels_by_span[span] != "reserved"
    ]
    spans_without_nearby_grant = [
        span
        for span in outermost_spans
        if not any(first - 25 <= span[0] < last + 25 for first, last in grant_spans)
    ]
    score = min(
        (
            LicensePolicy().freedom[labels_by_span[span]]
            for span in grant_spans + spans_without_nearby_grant
        ),
        default=0.5,
    )
    return ",".join(sorted(set(labels_by_span.values()))), score


def test_mixed_notice_labels_and_scores_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        *BASE_PHRASES,
        *NOTICE_PHRASES,
        *["All Rights Reserved", "cc", "lesser", "nc", "and so on " * 4] * 20,
    ]
    texts = [
        rng.choice([" ", "-", ".\n"]).join(rng.choices(fragments, k=rng.randrange(9)))
        for _ in range(600)
    ]
    results = scan_licenses(make_documents_df(spark, [*enumerate(texts)])).collect()
    assert {row.score for row in results} >= {0.0, 0.1, 0.4, 0.5, 0.9}
    for row in results:
        assert (row.labels, row.score) == brute_force_labels_and_score(
            row.text
        ), row.text


def test_spdx_tag_score_matches_source_expression_tree(spark):
    rng = random.Random(5)
    leaves = [
        ("MIT", 0.9),
        ("GPL-2.0+", 0.4),
        ("GPL-2.0 WITH GCC-exception-3.1", 0.6),
        ("CC0-1.0", 1.0),
        ("X-1", 0.5),
    ]

    def generate_expression(depth, parent_operator):
        if depth == 0 or rng.random() < 0.2:
            return rng.choice(leaves)
        operator, combine = rng.choice([("AND", min), ("OR", max)])
        operands, scores = zip(
            generate_expression(depth - 1, operator),
            generate_expression(depth - 1, operator),
        )
        text = f" {operator} ".join(operands)
        return (
            f"({text})" if (parent_operator, operator) == ("AND", "OR") else text
        ), combine(scores)

    cases = [generate_expression(4, None) for _ in range(300)]
    rows = [
        (doc_id, f"// SPDX-License-Identifier: {text}\nmore")
        for doc_id, (text, _) in enumerate(cases)
    ]
    results = scan_licenses(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    assert [(*row.expressions, row.score) for row in results] == cases


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
