"""Test column expressions against Python's built-in string and CSV handling."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from routegraph.core.reshaping import create_literal_table
from routegraph.functions.csv import split_fields, unquote
from routegraph.functions.routes import route_scope, unordered_pair
from routegraph.functions.text import WHITE_SPACE, equipment_types, lenient_id, strip
from tests.support.tables import collect_rows

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, texts):
    df = create_literal_table(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(expression(col("text"))).collect()]


def fields(line):
    return transform(split_fields(line), unquote)


def test_whitespace_matches_python_isspace():
    assert WHITE_SPACE == "".join(
        char for char in map(chr, range(0x110000)) if char.isspace()
    )


@few_examples
@given(
    st.lists(
        st.text(WHITE_SPACE + "ab!~\x00é\U0001f6eb" + chr(0x200B), max_size=5),
        min_size=30,
    )
)
def test_strip_matches_python(spark, texts):
    assert evaluate(spark, strip, [*texts, None]) == [
        *(text.strip() for text in texts),
        None,
    ]


@few_examples
@given(
    st.lists(
        st.lists(st.text('a, "\\é\U0001f6eb', max_size=4), min_size=1, max_size=5),
        min_size=20,
    )
)
def test_fields_round_trip_through_csv_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert evaluate(spark, fields, buffer.getvalue().splitlines()) == records


def test_malformed_quoting_returns_null(spark):
    # These lines are deliberately malformed for this test.
    assert (
        evaluate(spark, fields, ['"open', 'a"b', '"a"b', ' "a"', '"a" ,b', 'a,"""'])
        == [None] * 6
    )


def test_long_lines_do_not_cause_stack_overflow(spark):
    line = ",".join(['"' + '""' * 50_000 + '"', *["x"] * 50_000])
    assert evaluate(spark, fields, [line]) == [['"' * 50_000, *["x"] * 50_000]]


def test_ids_are_parsed_leniently_without_precision_loss(spark):
    cases = {
        "12": 12,
        "12.0": 12,
        "12.7": 12,
        "-12.7": -12,
        "+007": 7,
        "9007199254740993.0": 2**53 + 1,
    }
    cases |= dict.fromkeys(
        ["", " 12", "12\n", "12x", "1e3", ".5", "١٢", str(2**63), None]
    )
    assert evaluate(spark, lenient_id, cases) == list(cases.values())


def test_equipment_types(spark):
    cases = {
        "J2; J1;;J2 ;": ["J2", "J1"],
        "j1;J1/A": ["j1", "J1/A"],
        " ;\t": [],
        None: None,
    }
    assert evaluate(spark, equipment_types, cases) == list(cases.values())
    assert evaluate(spark, lambda text: equipment_types(text, "|"), ["a|b;c"]) == [
        ["a", "b;c"]
    ]


def test_route_with_null_endpoint_is_neither_self_loop_nor_domestic(spark):
    df = create_literal_table(
        spark,
        [("b", "a"), ("a", "a"), ("a", None), (None, None)],
        "one string, other string",
    )
    assert collect_rows(
        df.select(*unordered_pair("one", "other"), route_scope("one", "other"))
    ) == [
        ("a", "b", "International"),
        ("a", "a", "Domestic"),
        (None, "a", "International"),
        (None, None, "International"),
    ]
