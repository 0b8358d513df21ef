"""Tests for the file format parsers. All malformed files and pages are synthetic."""

import random

import pytest

from glasshouse.sources.delimited import explode_records, split_records
from glasshouse.sources.formats.html_table import table_body
from glasshouse.sources.formats.json_leaves import page_leaves
from tests.plain.formats import parse_csv_records
from tests.support import values


def test_delimited_parsing_matches_python_reference(spark):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(['"', '""', ";", "\n", "\r\n", "a", "é ", ""], k=12))
        for _ in range(1_500)
    ]
    texts.append('"' + 'long ""cell"";\n' * 8_000 + '";end' + ";" * 20_000)
    records_df = explode_records(
        spark.createDataFrame(enumerate(texts), "id int, text string"),
        split_records("text", ";"),
        ";",
    )
    assert values(records_df, "id", "record_no", "cells") == [
        (index, record_no, record)
        for index, text in enumerate(texts)
        for record_no, record in enumerate(parse_csv_records(text, ";"), start=1)
    ]


@pytest.mark.parametrize(
    ("html", "cells"),
    [
        (
            "<TABLE ID='t'><TBODY><TR><TD>a&amp;b&nbsp;&#x27;<!-- <td> --></TD></TR></TBODY></TABLE>",
            [["a&b\xa0'"]],
        ),
        (
            "<table id=t><tr><td>a<td>b<tr><th>head<tr><td>c</table><table><tr><td>later",
            [["a", "b"], ["c"]],
        ),
        (
            "<table id=t><thead><tr><td>h<tfoot><tr><td>f<tbody><tr><td>a</td>stray<td>cut off",
            [["a", "cut off"]],
        ),
        (
            "<table id=t><tbody><tr><td>a<table><tr><td>in</td></tr></table>z</td><td>b",
            [["ainz", "b"]],
        ),
        (
            '<table title="x > id=t"><tr><td>no</table><table id="t"><tr><td title="1>0">1 < 2 &lt;b&gt;',
            [["1 < 2 <b>"]],
        ),
        ("<table id=t></table><table id=t><tr><td>second", []),
        (
            "<script>'<table id=t><tr><td>x'</script><div id=t></div><table data-id=t id=tt><tr><td>no",
            None,
        ),
        ('<table id=t><tr><td><a title="<td>x">a</a><td>b', [["a", "b"]]),
        ('<input value="<!--"><table id=t><tr><td>a', [["a"]]),
        ("<style-guide></style-guide><table id=t><tr><td>a<<!-- -->td>b", [["a<td>b"]]),
        ('<a title="<table id=t>">', None),
        (None, None),
    ],
)
def test_extracts_html_table_cells(html, cells):
    [(body,)] = table_body(html, "t")
    assert (body and [[text for text, _ in row] for row in body]) == cells


def test_spans_are_listed_outermost_first():
    html = "<table id=t><tr><td><span> a<span>b</span></span>x<SPAN class=c>open"
    assert table_body(html, "t") == [([[(" abxopen", [" ab", "b", "open"])]],)]


def test_json_leaves_preserve_source_formatting():
    record = '{"A": {"b": {"c": 1.50}, "n": null}, "e": "", "t": true, "l": [1e3, {"x": "é"}], "s": "\\ud800"}'
    body = f'{{"value": [{record}, 7, {{}}]}}'
    expected_leaves = {
        "A.b.c": "1.50",
        "e": "",
        "t": "true",
        "l": '[1e3,{"x":"é"}]',
        "s": "\ufffd",
    }
    assert page_leaves(body) == [
        (1, expected_leaves, ["A.b.c"], None),
        (3, {}, [], None),
    ]


def test_malformed_json_page_returns_only_an_error():
    for body in [
        None,
        "",
        '{"value": [{"a": 1}',
        '{"value": {}}',
        "[]",
        '{"value": [NaN]}',
        "[" * 10**5,
    ]:
        [(position, leaves, _, error)] = page_leaves(body)
        assert position is None and leaves is None and error
