"""Parse SPDX license expressions with the shunting-yard algorithm and evaluate them."""

import re
from collections.abc import Callable
from itertools import pairwise

_TOKEN = re.compile(r"[()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


class MalformedExpression(ValueError):
    """Raised when the text is not a valid license expression."""


def extract_leading_expression(text: str) -> str:
    """Return the prefix of an ASCII text up to the first sentence end or two operands with no operator between."""
    sentence = re.split(r"\.(?:\s|$)", text, maxsplit=1)[0]
    for token, next_token in pairwise(_TOKEN.finditer(sentence.lower())):
        if token[0] not in ("(", *_PRECEDENCE) and next_token[0] not in (
            ")",
            *_PRECEDENCE,
        ):
            return sentence[: token.end()]
    return sentence


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to lowercase postfix tokens. Operator precedence is `with` > `and` > `or`."""
    output = []
    operator_stack = []
    expects_operand = True
    prev_token = None
    for token in _TOKEN.findall(expression.lower()):
        starts_operand = token != ")" and token not in _PRECEDENCE
        # `with` takes a single license and a single exception, never a parenthesized expression.
        if starts_operand != expects_operand or (prev_token, token) in (
            ("with", "("),
            (")", "with"),
        ):
            raise MalformedExpression(expression)
        if token == "(":
            operator_stack.append(token)
        elif starts_operand:
            output.append(token)
            expects_operand = False
        else:
            if token == "with" and operator_stack[-1:] == ["with"]:
                raise MalformedExpression(expression)
            while (
                operator_stack
                and operator_stack[-1] != "("
                and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
                expects_operand = True
            elif operator_stack:
                operator_stack.pop()
            else:
                raise MalformedExpression(expression)
        prev_token = token
    if expects_operand or "(" in operator_stack:
        raise MalformedExpression(expression)
    return output + operator_stack[::-1]


def extract_licenses(postfix: list[str]) -> list[str]:
    """Return the license identifiers in a postfix expression, excluding license exceptions."""
    next_tokens = [*postfix[1:], None]
    return [
        token
        for token, next_token in zip(postfix, next_tokens)
        if token not in _PRECEDENCE and next_token != "with"
    ]


def evaluate(
    postfix: list[str],
    license_score: Callable[[str], float],
    exception_score: Callable[[str], float],
) -> float:
    """Return the permissiveness score of a postfix expression: `or` takes the maximum, `and` the minimum.

    `with` takes the maximum of the license's `license_score` and the exception's `exception_score`.
    """
    stack = []
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if token in _PRECEDENCE:
            stack.append((min if token == "and" else max)(stack.pop(), stack.pop()))
        else:
            stack.append(
                exception_score(token) if next_token == "with" else license_score(token)
            )
    return stack.pop()
