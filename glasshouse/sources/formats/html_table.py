"""Extract the body cells of a table in an HTML page.

The page is tokenized in a single pass. Each tag, comment and script is consumed as one token, so its
contents are never mistaken for markup. As HTML allows, `tbody` and the closing tags of rows and cells
may be omitted, and tables may be nested.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_MARKUP_RE = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\1\s*>|\Z)
            | (/?[a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
            | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)

# A (tag name, trailing text) pair for each tag in a cell.
_Cell = list[tuple[str, str]]


def table_body(html: str | None, table_id: str) -> list[tuple]:
    """Return a single row holding the first body of the first table with this ID, or None if there is no such table.

    The body is a list of the rows that contain a `td`; each cell is a (text, span texts) tuple.
    """
    tokens = _MARKUP_RE.split(html or "")
    tags = zip(
        ((name or "").lower() for name in tokens[2::4]), tokens[3::4], tokens[4::4]
    )
    if not any(
        name == "table" and _get_id_attribute(attributes) == table_id
        for name, attributes, _ in tags
    ):
        return [(None,)]
    return [
        (
            [
                [(_cell_text(cell), _span_texts(cell)) for cell in row]
                for row in _parse_body_rows(tags)
                if row
            ],
        )
    ]


def _get_id_attribute(attributes: str) -> str | None:
    return next(
        (
            "".join(value)
            for name, *value in _ATTRIBUTE_RE.findall(attributes)
            if name.lower() == "id"
        ),
        None,
    )


def _parse_body_rows(tags: Iterator[tuple[str, str, str]]) -> list[list[_Cell]]:
    """Parse body rows from the (name, attributes, trailing text) tuples that follow a table's opening tag."""
    rows = []
    in_body = True
    in_cell = False
    nesting_depth = 0
    for name, _, text in tags:
        if nesting_depth or name == "table":
            nesting_depth += (name == "table") - (name == "/table")
        elif name == "td" and in_body and rows:
            rows[-1].append([])
            in_cell = True
        elif name in ("td", "/td", "th", "/th", "/tr"):
            in_cell = False
        elif name == "tr":
            rows.append([])
            in_cell = False
        elif name in ("/tbody", "/table"):
            break
        elif name in ("thead", "tfoot", "/thead", "/tfoot", "tbody"):
            in_body = name not in ("thead", "tfoot")
            in_cell = False
        if in_cell:
            rows[-1][-1].append((name, unescape(text)))
    return rows


def _cell_text(cell: _Cell) -> str:
    return "".join([text for _, text in cell])


def _span_texts(cell: _Cell) -> list[str]:
    span_ranges, open_spans = [], []
    for index, (name, _) in enumerate(cell):
        if name == "span":
            span_ranges.append([index, len(cell)])
            open_spans.append(span_ranges[-1])
        elif name == "/span" and open_spans:
            open_spans.pop()[1] = index
    return [_cell_text(cell[start:end]) for start, end in span_ranges]
