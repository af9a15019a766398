"""Test conversation repair against a brute-force search over all edits. All chat turns are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest

from spreadlake.llm import turn_search
from spreadlake.llm.conversations import repair_conversations, transcript_digests
from spreadlake.llm.turn_search import EditCosts, find_min_cost_repair
from tests.llm.texts import sort_rows, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
CHEAP_INSERTS = EditCosts(rerole=3, delete=4, insert=1, truncated=2)
ROLES = {"u": "user", "a": "assistant"}


def brute_force_min_edit(
    roles: str, faults: str, costs: EditCosts
) -> tuple[int, str, str]:
    """Return the minimum (cost, audit string, resulting role initials), validating roles only with the regex."""

    def collapse_pairs(prefix: str) -> str:
        return re.sub("(ua)+", "ua", prefix)

    @cache
    def search(row_idx: int, prefix: str, n_inserted: int) -> tuple:
        candidates = (
            [(0, "", "")]
            if row_idx == len(roles) and re.fullmatch("(s?(ua)+)?", prefix)
            else []
        )
        edits = [("I", costs.insert, initial) for initial in "ua" if n_inserted < 2]
        if row_idx < len(roles):
            edits.append(("D", costs.delete, ""))
            if faults[row_idx] in "t-":
                penalty = costs.truncated * (faults[row_idx] == "t")
                edits += [
                    ("K", penalty, roles[row_idx]),
                    *(("R", penalty + costs.rerole, initial) for initial in "ua"),
                ]
        for edit, edit_cost, initial in edits:
            if re.fullmatch("s?(ua)*u?", prefix + initial):
                is_insert = edit == "I"
                cost, audit, initials = search(
                    row_idx + (not is_insert),
                    collapse_pairs(prefix + initial),
                    is_insert * (n_inserted + 1),
                )
                candidates.append((edit_cost + cost, edit + audit, initial + initials))
        return min(candidates, default=(10**9, "", ""))

    return search(0, "", 0)


def brute_force(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[tuple, list[tuple]]:
    """Return the expected report and repaired (role, text) pairs for one conversation's (turn, role, text) rows."""
    rows = sorted(
        ((turn, role or "", text or "") for turn, role, text in rows),
        key=lambda r: (r[0] is not None, r),
    )
    messages, faults = [row[1:] for row in rows], ""
    for idx, (role, text) in enumerate(messages):
        stripped = text.strip(" \t\n\v\f\r")
        faults += (
            "b"
            if not stripped
            else (
                "d"
                if (role, text) in messages[:idx]
                else "-" if stripped[-1] in ".!?" else "t"
            )
        )
    roles = "".join(role[:1] or "?" for role, _ in messages)
    turns = {row[0] for row in rows} - {None}
    cost, audit, initials = brute_force_min_edit(roles, faults, costs)
    message_iter = iter(messages)
    initial_iter = iter(initials)
    repaired = []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(message_iter)
        if edit != "D":
            initial = next(initial_iter)
            repaired.append((role if edit == "K" else ROLES[initial], text))
    n_gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    n_illegal = sum("".join(pair) not in ("su", "ua", "au") for pair in pairwise(roles))
    return (n_gaps, *map(faults.count, "bdt"), n_illegal, cost, audit), repaired


def hash_conversation(repaired: list[tuple]) -> str:
    return hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()


@pytest.mark.parametrize(
    "costs", [EditCosts(), CHEAP_INSERTS, EditCosts(1, 1, 1, 0)], ids=str
)
def test_search_is_optimal_for_all_short_and_random_long_sequences(costs):
    rng = random.Random(1)
    turn_types = list(product("sua?", "-tb"))
    sequences = [
        rows for length in range(4) for rows in product(turn_types, repeat=length)
    ]
    sequences += [
        rng.choices([*turn_types, *product("ua", "--d")], k=rng.randint(4, 60))
        for _ in range(300)
    ]
    for rows in sequences:
        roles, faults = ("".join(row[field] for row in rows) for field in range(2))
        assert (
            find_min_cost_repair(roles, faults, costs)
            == brute_force_min_edit(roles, faults, costs)[:2]
        )


@pytest.mark.parametrize(
    ("roles", "faults", "expected"),
    [
        ("sua", "---", (0, "KKK")),
        ("s", "-", (2, "D")),
        ("uu", "--", (1, "KR")),
        ("uua", "---", (2, "DKK")),
        ("uau", "---", (2, "KKD")),
        ("ua", "-t", (4, "DD")),
        ("asua", "b---", (2, "DKKK")),
    ],
)
def test_repair_matches_hand_computed_cases(roles, faults, expected):
    assert find_min_cost_repair(roles, faults) == expected


@pytest.mark.parametrize("alphabet", ["u", "ua", "sua?"])
def test_search_visits_bounded_number_of_nodes_per_row(monkeypatch, alphabet):
    rng = random.Random(2)
    visits = []
    original_branches = turn_search._branches
    monkeypatch.setattr(
        turn_search,
        "_branches",
        lambda *args: visits.append(1) or original_branches(*args),
    )
    roles, faults = (
        "".join(rng.choices(letters, k=20_001)) for letters in (alphabet, "------tb")
    )
    assert len(find_min_cost_repair(roles, faults)[1]) == len(roles)
    assert len(visits) < 20 * len(roles)


def generate_dirty_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 5 + ["system", "tool", "admin", "User", "", None]
    texts = [
        None,
        "",
        " \n",
        "Hi.",
        "Hi. ",
        "Why?\t",
        "cut of",
        "🙂",
        "No! ",
        *(f"Point {n}." for n in range(30)),
    ]
    turn_counts = {None: 5, 0: 150} | {
        conv_id: rng.randint(1, 9) for conv_id in range(1, 60)
    }
    rows = [
        (
            conv_id,
            rng.choice([None, -turn, 2 * turn, *[turn] * 9]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    long_text_rows = [
        (60, turn, "user", "word " * 400_000 + ending)
        for turn, ending in enumerate("..!")
    ]
    return [*rows, *rng.sample(rows, 20), *long_text_rows, (61, None, None, None)]


@pytest.mark.parametrize(
    ("costs", "block_turns"),
    [(EditCosts(), 1024), (EditCosts(), 1), (CHEAP_INSERTS, 4)],
    ids=str,
)
def test_report_turns_and_digests_match_brute_force_for_any_block_size(
    spark, costs, block_turns
):
    rows = generate_dirty_rows(3)
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA),
        "block",
        "place",
        "edit",
        "position",
        "cost",
        "fault",
    )
    result = repair_conversations(turns_df, costs, block_turns)
    expected = {
        conv_id: brute_force([row[1:] for row in rows if row[0] == conv_id], costs)
        for conv_id in {row[0] for row in rows}
    }
    assert sort_rows(result.report.collect()) == sort_rows(
        (conv_id, *report, len(repaired))
        for conv_id, (report, repaired) in expected.items()
    )
    assert sort_rows(result.turns.drop("edit", "turn").collect()) == sort_rows(
        (conv_id, position, *turn)
        for conv_id, (_, repaired) in expected.items()
        for position, turn in enumerate(repaired)
    )
    digests = dict(transcript_digests(result.turns).collect())
    assert digests == {
        conv_id: hash_conversation(repaired)
        for conv_id, (_, repaired) in expected.items()
        if repaired
    }


def test_repaired_turns_record_edit_and_source_turn(spark):
    rows = [
        ("chat", 4, "assistant", "Hello."),
        ("chat", 7, "user", "Bye."),
        ("chat", 8, "user", "Bye."),
    ]
    result = repair_conversations(
        spark.createDataFrame(rows, SCHEMA.replace("long", "string", 1)), CHEAP_INSERTS
    )
    assert result.report.collect() == [("chat", 2, 0, 1, 0, 1, 6, "IKKDI", 4)]
    assert sorted(result.turns.collect()) == [
        ("chat", 0, "user", "", "I", None),
        ("chat", 1, "assistant", "Hello.", "K", 4),
        ("chat", 2, "user", "Bye.", "K", 7),
        ("chat", 3, "assistant", "", "I", None),
    ]


def test_digest_spans_batches_and_repair_is_idempotent(spark):
    rows = [(1, turn, "user", f"Line {turn}.") for turn in range(25_000)]
    repaired_df = repair_conversations(spark.createDataFrame(rows, SCHEMA)).turns
    expected = hash_conversation(
        [(ROLES["ua"[turn % 2]], text) for _, turn, _, text in rows]
    )
    assert transcript_digests(repaired_df).collect() == [(1, expected)]
    second_repair = repair_conversations(
        repaired_df.withColumn("turn", repaired_df.position)
    )
    assert second_repair.report.select("illegal", "cost").collect() == [(0, 0)]


def test_empty_input_gap_overflow_and_invalid_costs(spark):
    empty_result = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert (
        empty_result.report.isEmpty()
        and empty_result.turns.isEmpty()
        and transcript_digests(empty_result.turns).isEmpty()
    )
    overflow_df = spark.createDataFrame(
        [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")], SCHEMA
    )
    assert repair_conversations(overflow_df).report.select(
        "gaps", "audit"
    ).collect() == [(None, "KK")]
    with pytest.raises(ValueError):
        EditCosts(insert=0)
