"""Find the minimum-cost edits that make a conversation's roles alternate, by depth-first branch and bound.

A search node is the number of rows processed plus the state that determines the next expected role.
Its branches are the edits Delete, Insert, Keep and Rerole, tried in that order, so edit scripts are
visited in ASCII order and the first one found at a given cost is the lexicographically smallest. A
branch is pruned if its cost plus a lower bound for the remaining rows cannot beat the incumbent, or if
its node was already reached at the same or lower cost. Once the stack is empty, the incumbent is optimal.

The bound is within a constant of the true cost, so each node is visited only a few times regardless
of how many rows follow.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

# Codes for the first fault found in a row. Blank and duplicate rows must be deleted.
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
SOUND = "-"

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_ACCEPTING_STATES = (_START, _AFTER_ASSISTANT)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for retaining a truncated row. Keeping any other row is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "An edit costs 1 at least, and a truncated row nothing at least"
            )


def compute_suffix_lower_bounds(
    roles: str, faults: str, costs: EditCosts
) -> tuple[array, array]:
    """Return lower bounds on the cost of repairing each suffix, expecting a user or an assistant turn first.

    The bounds relax the constraint that the last turn is the assistant's, and do not special-case system rows.
    """
    user_bounds, assistant_bounds = (
        array("q", [0]) * (len(roles) + 1) for _ in range(2)
    )
    for row in reversed(range(len(roles))):
        user_cost = user_bounds[row + 1] + costs.delete
        assistant_cost = assistant_bounds[row + 1] + costs.delete
        if faults[row] not in (BLANK, DUPLICATE):
            keep_cost = costs.truncated * (faults[row] == TRUNCATED)
            user_cost = min(
                user_cost,
                keep_cost
                + costs.rerole * (roles[row] != "u")
                + assistant_bounds[row + 1],
            )
            assistant_cost = min(
                assistant_cost,
                keep_cost + costs.rerole * (roles[row] != "a") + user_bounds[row + 1],
            )
        user_bounds[row], assistant_bounds[row] = min(
            user_cost, assistant_cost + costs.insert
        ), min(assistant_cost, user_cost + costs.insert)
    return user_bounds, assistant_bounds


def _branches(
    role: str, fault: str, state: int, costs: EditCosts
) -> Iterator[tuple[str, int, int]]:
    """Yield each valid edit at a row with its cost and next state. An empty `fault` marks the end of input."""
    expected_role, next_state = (
        ("a", _AFTER_ASSISTANT) if state == _AFTER_USER else ("u", _AFTER_USER)
    )
    if fault:
        yield "D", costs.delete, state
    yield "I", costs.insert, next_state
    if fault in (TRUNCATED, SOUND):
        keep_cost = costs.truncated * (fault == TRUNCATED)
        if role == "s" and state == _START:
            yield "K", keep_cost, _AFTER_SYSTEM
        yield (
            ("K", keep_cost, next_state)
            if role == expected_role
            else ("R", keep_cost + costs.rerole, next_state)
        )


def find_min_cost_repair(
    roles: str, faults: str, costs: EditCosts = EditCosts()
) -> tuple[int, str]:
    """Return the minimum cost and the edit script that makes the roles match `(s?(ua)+)?`.

    `roles` and `faults` have one character per row. Ties go to the lexicographically smallest script.
    """
    user_bounds, assistant_bounds = compute_suffix_lower_bounds(roles, faults, costs)

    def lower_bound(row: int, state: int) -> int:
        if state == _AFTER_USER:
            return assistant_bounds[row]
        # Keeping a system row saves at most the cost of deleting it.
        return user_bounds[row] - costs.delete * (state == _START and row < len(roles))

    # Inserting one assistant turn completes any alternating sequence, so some repair beats this initial incumbent.
    best_cost, best_edits = user_bounds[0] + costs.insert + 1, ""
    min_visit_cost = [array("q", [best_cost]) * (len(roles) + 1) for _ in _STATES]
    stack, path = [(0, _START, 0, 0, "")], []
    while stack:
        row, state, cost, depth, edit = stack.pop()
        if (
            cost + lower_bound(row, state) >= best_cost
            or cost >= min_visit_cost[state][row]
        ):
            continue
        min_visit_cost[state][row] = cost
        path[depth:] = [edit]
        if row == len(roles) and state in _ACCEPTING_STATES:
            best_cost, best_edits = cost, "".join(path)
            continue
        for edit, edit_cost, next_state in reversed(
            [*_branches(roles[row : row + 1], faults[row : row + 1], state, costs)]
        ):
            next_row = row + (edit != "I")
            if cost + edit_cost + lower_bound(next_row, next_state) < best_cost:
                stack.append((next_row, next_state, cost + edit_cost, depth + 1, edit))
    return best_cost, best_edits
