"""Flatten nested JSON objects into leaf values, preserving the original formatting of numbers and array elements.

Spark's JSON functions reformat numbers (``1e-05`` becomes ``1.0E-5``) and only reach a fixed depth,
so this small step runs as a Python UDF. The parser is iterative, so it handles any nesting depth.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_LITERAL = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"
_TOKEN = re.compile(rf"(?P<string>{_STRING})|(?P<literal>{_LITERAL})|[^ \t\n\r]")
_VALUE_START_TOKENS = ("string", "literal", "{", "[")
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_LEAVES_TYPE = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))


def _decode_string_token(string_token: str) -> str:
    return json.loads(string_token).encode(errors="replace").decode()


def _tokenize_object(document: str) -> list[str]:
    """Tokenize ``document``, returning an empty list unless it is exactly one valid JSON object."""
    tokens, bracket_stack, expected = [], [], ("{",)
    for match in _TOKEN.finditer(document):
        token_type = (
            "key"
            if match.lastgroup == "string" and "key" in expected
            else match.lastgroup or match[0]
        )
        if token_type not in expected:
            return []
        tokens.append(match[0])
        if token_type in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token_type])
        elif token_type in _CLOSING_BRACKETS.values():
            bracket_stack.pop()
        if token_type in ("key", ":"):
            expected = (":",) if token_type == "key" else _VALUE_START_TOKENS
        elif token_type in ("{", "[", ","):
            member_start = ("key",) if bracket_stack[-1] == "}" else _VALUE_START_TOKENS
            expected = (
                member_start
                if token_type == ","
                else (*member_start, bracket_stack[-1])
            )
        else:
            expected = (",", bracket_stack[-1]) if bracket_stack else ()
    return [] if expected else tokens


def _extract_leaves(document: str | None, root: str) -> list[tuple[str, str | None]]:
    leaves = []
    path = [root]
    tokens = iter(_tokenize_object(document or "")[1:])
    for token in tokens:
        if token == "}":
            path.pop()
        elif token != ",":
            key = _decode_string_token(token)
            _colon = next(tokens)
            value = next(tokens)
            if value == "{":
                path.append(key)
                continue
            value_tokens, depth = [value], int(value == "[")
            while depth:
                value_tokens.append(next(tokens))
                depth += (value_tokens[-1] == "[") - (value_tokens[-1] == "]")
            text = (
                _decode_string_token(value)
                if value.startswith('"')
                else "".join(value_tokens)
            )
            leaves.append((".".join([*path, key]), None if value == "null" else text))
    return leaves


def flatten_json(document: Column, root: str) -> Column:
    """Flatten a JSON object into (dotted ``name``, ``value``) pairs; any other input gives an empty array."""

    @arrow_udf("array<struct<name string, value string>>")
    def flatten_udf(documents: pa.Array) -> pa.Array:
        encoded = documents.dictionary_encode(null_encoding="encode")
        parsed = pa.array(
            [_extract_leaves(text, root) for text in encoded.dictionary.to_pylist()],
            _LEAVES_TYPE,
        )
        return parsed.take(encoded.indices)

    return flatten_udf(document)
