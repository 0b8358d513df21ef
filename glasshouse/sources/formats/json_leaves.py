"""Flatten the JSON records in a page to any depth, preserving number literals exactly.

Spark's JSON functions need the nesting depth up front, and normalize 1.50 to 1.5.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

_LONE_SURROGATE_RE = re.compile(r"[\ud800-\udfff]")


class _NumberLiteral(str):
    """The source text of a JSON number."""


def page_leaves(body: str | None) -> list[tuple]:
    """Return (position, leaves by dotted path, numeric paths, None) for each object in the top-level 'value' array.

    A page that cannot be parsed returns a single row containing only the error message.
    """
    try:
        return [
            (position, *_flatten_record(record), None)
            for position, record in enumerate(_parse_records(body), start=1)
            if isinstance(record, dict)
        ]
    except (ValueError, RecursionError) as error:
        return [(None, None, None, str(error))]


def page_length(body: str | None) -> list[tuple]:
    """Return a single row holding the length of the top-level 'value' array, or None if parsing fails."""
    try:
        return [(len(_parse_records(body)),)]
    except ValueError:
        return [(None,)]


def _parse_records(body: str | None) -> list:
    if body is None:
        raise ValueError("no body")
    try:
        page = json.loads(
            body,
            parse_int=_NumberLiteral,
            parse_float=_NumberLiteral,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError) as error:
        raise ValueError(f"malformed JSON: {error}") from error
    if not isinstance(page, dict) or not isinstance(page.get("value"), list):
        raise ValueError("no array 'value'")
    return page["value"]


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def _flatten_record(record: dict) -> tuple[dict[str, str], list[str]]:
    leaves = dict(_iter_leaves(record, ""))
    text_by_path = {
        path: _replace_lone_surrogates(
            value if isinstance(value, str) else _to_compact_json(value)
        )
        for path, value in leaves.items()
    }
    return text_by_path, [
        path for path, value in leaves.items() if isinstance(value, _NumberLiteral)
    ]


def _iter_leaves(record: dict, prefix: str) -> Iterator[tuple[str, object]]:
    for name, value in record.items():
        if isinstance(value, dict):
            yield from _iter_leaves(value, f"{prefix}{name}.")
        elif value is not None:
            yield _replace_lone_surrogates(prefix + name), value


def _to_compact_json(value: object) -> str:
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(name)}:{_to_compact_json(item)}"
                for name, item in value.items()
            )
            + "}"
        )
    return (
        value
        if isinstance(value, _NumberLiteral)
        else json.dumps(value, ensure_ascii=False)
    )


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with U+FFFD. JSON escapes can produce them, but UTF-8 cannot encode them."""
    return text if text.isascii() else _LONE_SURROGATE_RE.sub("\ufffd", text)
