"""Fallback handling for valid JSON that exceeds the standard library's nesting or number size limits.

These functions are slow, so they are reserved for input that the standard library cannot handle.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass
from typing import Any

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
_TOKEN = re.compile(rf"[ \t\n\r]*+([][{{}},:]|{_STRING}|{_NUMBER}|true|false|null|\Z)")
_CLOSING_BRACKETS = {list: "]", dict: "}"}


@dataclass(frozen=True)
class LongInteger:
    """A very large integer stored as a digit string, since converting it to ``int`` takes quadratic time."""

    digits: str


class _Tokenizer:
    def __init__(self, text: str) -> None:
        self._text = text
        self._at = 0

    def next(self) -> str:
        """Return the next token, or an empty string at the end of the input."""
        match = _TOKEN.match(self._text, self._at)
        if not match:
            raise ValueError(f"no JSON at character {self._at}")
        self._at = match.end()
        return match[1]


def _parse_scalar(token: str) -> Any:
    return (
        LongInteger(token)
        if len(token) > 600 and token.lstrip("-").isdigit()
        else json.loads(token)
    )


def parse(text: str) -> Any:
    """Parse one strict JSON value without recursion.

    Raises:
        ValueError: If the input is not exactly one valid JSON value.
    """
    tokenizer, root = _Tokenizer(text), []
    stack, token = [root], tokenizer.next()
    while True:
        if isinstance(container := stack[-1], dict):
            if not token.startswith('"') or tokenizer.next() != ":":
                raise ValueError("a member needs a name and a colon")
            key, token = json.loads(token), tokenizer.next()
        value = {} if token == "{" else [] if token == "[" else _parse_scalar(token)
        if isinstance(container, dict):
            container[key] = value
        else:
            container.append(value)

        token = tokenizer.next()
        if type(value) in _CLOSING_BRACKETS:
            stack.append(value)
            if token != _CLOSING_BRACKETS[type(value)]:
                continue
        while len(stack) > 1 and token == _CLOSING_BRACKETS[type(stack[-1])]:
            stack.pop()
            token = tokenizer.next()
        if token != ("," if len(stack) > 1 else ""):
            raise ValueError(
                "a value is followed by something other than a comma or its end"
            )
        if len(stack) == 1:
            return root[0]
        token = tokenizer.next()


def collect_containers(value: Any) -> list[dict | list]:
    """Return all objects and arrays in a value in breadth-first order, parents before children."""
    containers = [value] if type(value) in _CLOSING_BRACKETS else []
    for container in containers:
        children = container.values() if type(container) is dict else container
        containers += [child for child in children if type(child) in _CLOSING_BRACKETS]
    return containers


def serialize(value: Any, sort_arrays: bool) -> str:
    """Serialize a value as compact JSON with sorted keys. Overflowed floats become ``1e+999`` or ``-1e+999``."""
    json_by_id = {}

    def serialize_node(node: Any) -> str:
        if type(node) in _CLOSING_BRACKETS:
            return json_by_id.pop(id(node))
        if type(node) is float and math.isinf(node):
            return "1e+999" if node > 0 else "-1e+999"
        return (
            node.digits
            if type(node) is LongInteger
            else json.dumps(node, ensure_ascii=False)
        )

    for container in reversed(collect_containers(value)):
        if type(container) is dict:
            members = (
                f"{serialize_node(key)}:{serialize_node(container[key])}"
                for key in sorted(container)
            )
            json_by_id[id(container)] = "{" + ",".join(members) + "}"
        else:
            elements = list(map(serialize_node, container))
            json_by_id[id(container)] = (
                "[" + ",".join(sorted(elements) if sort_arrays else elements) + "]"
            )
    return serialize_node(value)
