"""Iterative decoding and encoding of JSON that is nested too deeply for Python's recursive scanner and encoder.

Both track open arrays and objects on an explicit stack and delegate scalar values to the standard library.
"""

import json
import re
from collections.abc import Callable
from typing import Any

_PUNCTUATION_RE = re.compile(r"[ \t\r\n]*([\[\]{},:]?)[ \t\r\n]*")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def decode(text: str, decoder: json.JSONDecoder) -> tuple[Any, int]:
    """Return the first JSON value in `text` and its end offset, like `decoder.raw_decode`."""
    pos = 0

    def consume(*allowed: str) -> str:
        nonlocal pos
        token_match = _PUNCTUATION_RE.match(text, pos)
        if token_match[1] not in allowed:
            raise ValueError(f"unexpected text at {pos}")
        pos = token_match.end()
        return token_match[1]

    # One entry per open container: its closing bracket and its items (alternating keys and values for an object).
    stack: list[tuple[str, list]] = []
    while True:
        if close_bracket := _CLOSING_BRACKETS.get(consume("", *_CLOSING_BRACKETS)):
            if not text.startswith(close_bracket, pos):
                stack.append((close_bracket, []))
                continue
            value = [] if consume(close_bracket) == "]" else {}
        else:
            value, pos = decoder.raw_decode(text, pos)
        while stack:
            close_bracket, items = stack[-1]
            items.append(value)
            is_key = close_bracket == "}" and len(items) % 2 == 1
            if is_key and type(value) is not str:
                raise ValueError(f"a key must be a string at {pos}")
            if (
                consume(":") if is_key else consume(",", close_bracket)
            ) != close_bracket:
                break
            stack.pop()
            value = (
                items
                if close_bracket == "]"
                else decoder.object_pairs_hook(list(zip(items[::2], items[1::2])))
            )
        else:
            return value, pos


def encode(value: Any, write_scalar: Callable[[Any], str]) -> str:
    """Serialize `value` as JSON with sorted keys and no whitespace."""
    # Serialized fragments on the stack are wrapped in tuples to distinguish them from JSON values.
    stack, parts = [value], []
    while stack:
        node = stack.pop()
        if type(node) in (list, dict):
            open_bracket = "[" if type(node) is list else "{"
            prefixes = (
                [""] * len(node)
                if type(node) is list
                else [f"{write_scalar(key)}:" for key in sorted(node)]
            )
            items = node if type(node) is list else [node[key] for key in sorted(node)]
            parts.append(open_bracket)
            stack.append((_CLOSING_BRACKETS[open_bracket],))
            for i in reversed(range(len(items))):
                stack += [items[i], ("," * (i > 0) + prefixes[i],)]
        else:
            parts.append(node[0] if type(node) is tuple else write_scalar(node))
    return "".join(parts)
