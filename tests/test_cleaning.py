"""Test cleaning and normalisation on a small dataset with hand-computed expected results."""

import pytest

from routegraph.operators import cleaning, normalizing
from tests.support.tables import assert_rows, table

RECORDS = [
    (1, "Ace", "X", " Alder ", "Aville", "X", "Birch", "Bville", "W", "J1;J2"),
    (2, "Ace", "X", "Birch", "Bville", "W", "Alder", None, "X", "J1"),
    (3, "Bolt", "Y", "Twin", "Tville", "Z", "Alder", "Aville", "X", None),
    (4, "Bolt", "X", "Twin", "Tville", "Y", "Birch", "Bville", "X", "J2"),
    (5, "Bolt", "X", "Alder", "Aville", "X", "Twin", "Tville", "Y", "J3"),
    (9, "Ace", "X", "Alder", "Aville", "X", None, None, None, "J1"),
]


@pytest.fixture
def records(spark):
    return cleaning.strip_cells(table(spark, "route_records", RECORDS))


@pytest.fixture
def corrections(spark):
    return table(
        spark,
        "airport_corrections",
        [("Alder", "Aville", "X"), ("Birch", "Bville", "X"), ("Elm", "E", "X")],
    )


def test_correction_log_counts_each_endpoint_separately(records, corrections):
    log_df = cleaning.correction_log(cleaning.stack_roles(records), corrections)
    assert_rows(
        log_df, [("Alder", "Aville", "X", 1, 3), ("Birch", "Bville", "X", 2, 3)]
    )


def test_only_uncorrected_conflicts_remain(records, corrections):
    variants_df = cleaning.stack_roles(records)
    assert_rows(
        cleaning.audit_conflicts(variants_df).select("name").distinct(),
        [("Alder",), ("Birch",), ("Twin",)],
    )
    residual_df = cleaning.residual_conflicts(variants_df, corrections)
    assert_rows(residual_df, [("Twin", "Tville", "Y", 2), ("Twin", "Tville", "Z", 2)])


@pytest.mark.parametrize(
    ("vote", "twin", "bolt"), [("distinct", "Z", "Y"), ("rows", "Y", "X")]
)
def test_builds_graph_tables_with_each_vote_strategy(
    records, corrections, vote, twin, bolt
):
    variants_df = cleaning.correct_variants(cleaning.stack_roles(records), corrections)
    graph = normalizing.build_graph(records, variants_df, vote)
    assert_rows(
        graph.airports,
        [
            (1, "Alder", "Aville", "X"),
            (2, "Birch", "Bville", "X"),
            (3, "Twin", "Tville", twin),
        ],
    )
    assert_rows(graph.airlines, [(1, "Ace", "X"), (2, "Bolt", bolt)])
    assert_rows(
        graph.routes.filter("route_id > 4"), [(5, 2, 1, 3, "J3"), (6, 1, 1, None, "J1")]
    )
    assert_rows(graph.operates, [(1, 1), (1, 2), (2, 1), (2, 3)])
    assert_rows(normalizing.unresolved_keys(graph.routes), [(0, 1, 0, 1)])
    assert graph.edges().count() == 5


def test_canonicalize_resolves_city_and_country_independently(spark):
    locations = [
        ("P", "1"),
        ("P", "2"),
        ("Q", "3"),
        ("R", "3"),
        ("S", "4"),
        ("S", "4"),
        ("S", "4"),
    ]
    df = table(
        spark,
        "route_records",
        [(i, None, None, "Twin", *location) for i, location in enumerate(locations)],
    )
    assert_rows(
        normalizing.canonicalize(
            cleaning.stack_roles(df), ["name"], cleaning.LOCATION_COLUMNS
        ),
        [("Twin", "P", "3")],
    )


def test_canonicalize_rejects_unknown_vote_strategy(records):
    with pytest.raises(ValueError, match="vote"):
        normalizing.canonicalize(
            cleaning.stack_roles(records), ["name"], cleaning.LOCATION_COLUMNS, "dice"
        )
