import random
from fractions import Fraction
from itertools import combinations

import pytest

from schemaferry.operators import similarity
from schemaferry.operators.definitions import get_current_definitions
from schemaferry.operators.dialect import count_dialect_features
from schemaferry.operators.layouts import extract_physical_design, table_columns
from schemaferry.operators.similarity import (
    SimilarityCriteria,
    find_similar_table_pairs,
    cluster_similar_tables,
)
from tests.support import to_multiset, make_history_df, logged


def definitions(spark, **ddl_by_name):
    rows = [logged(name, ddl_output=ddl) for name, ddl in ddl_by_name.items()]
    return get_current_definitions(make_history_df(spark, rows))


def test_column_parsing_handles_quotes_and_nested_parentheses(spark):
    nested = "(" * 40 + "1, 2" + ")" * 40
    ddl = f"""CREATE TABLE d."t (x)" (
        "Net, ""kg"" (x)" Decimal(15, 4) not null, note CHAR(1) TITLE 'a), NOT NULL',
        CHECK (a IS NOT NULL), deep ARR{nested} CHECK {nested} NOT NULL, bare) PRIMARY INDEX (note)"""
    assert to_multiset(
        table_columns(definitions(spark, t=ddl)).drop("db", "object")
    ) == to_multiset(
        [
            (1, 'net, "kg" (x)', "DECIMAL(15,4)", True),
            (2, "note", "CHAR(1)", False),
            (3, "deep", "ARR" + nested.replace(" ", ""), True),
            (4, "bare", None, False),
        ]
    )


def make_near_duplicate_tables():
    rng = random.Random(8)
    tables = {}
    for width in (4, 5, 6, 10, 15, 26, 31, 33, 60, 66, 130):
        base_columns = rng.sample(range(150), width)
        for variant in range(9):
            shared_columns = rng.sample(
                base_columns, width - rng.randint(0, width // 4)
            )
            extra_columns = rng.sample(range(400), rng.randint(0, width // 5))
            tables[f"w{width}c{variant}"] = (
                set(base_columns) if variant < 3 else {*shared_columns, *extra_columns}
            )
    return tables


def find_similar_pairs(tables, threshold):
    return [
        ("db", a, "db", b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(tables.items()), 2)
        if min(len(x), len(y)) >= 5 and Fraction(len(x & y), len(x | y)) >= threshold
    ]


def make_table_definitions(spark, tables):
    ddl_by_name = {
        name: f"({', '.join(f'c{n} INT' for n in column_ids)})"
        for name, column_ids in tables.items()
    }
    return definitions(spark, **ddl_by_name)


@pytest.fixture
def comparisons(monkeypatch):
    """Record the similarity search's candidate pair counts, including duplicate pairs."""
    counts, original_verify = [], similarity._verified

    def verify_spy(candidates_df, *args):
        counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(similarity, "_verified", verify_spy)
    return counts


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_pairs_match_brute_force_across_table_widths(spark, threshold):
    tables = make_near_duplicate_tables()
    pairs_df = find_similar_table_pairs(
        make_table_definitions(spark, tables),
        SimilarityCriteria(threshold),
        block_size=2,
    )
    assert to_multiset(pairs_df) == to_multiset(find_similar_pairs(tables, threshold))


def test_clusters_are_connected_components_of_similar_pairs(spark):
    rng = random.Random(9)
    tables = {
        f"t{n}": set(rng.sample(range(13), rng.randint(5, 9))) for n in range(150)
    }
    cluster_by_table = {name: {name} for name in tables}
    for _, a, _, b, _ in find_similar_pairs(tables, Fraction(4, 5)):
        cluster_by_table |= dict.fromkeys(
            merged := cluster_by_table[a] | cluster_by_table[b], merged
        )
    clusters_df = cluster_similar_tables(
        make_table_definitions(spark, tables), block_size=3
    )
    assert to_multiset(
        clusters_df.select("object", "group_object", "group_size")
    ) == to_multiset(
        (name, min(members), len(members))
        for name, members in cluster_by_table.items()
        if len(members) > 1
    )


def test_common_columns_alone_produce_no_candidate_pairs(spark, comparisons):
    tables = {f"t{n}": {1, 2, 3, 4, 5, 100 + n} for n in range(500)}
    assert find_similar_table_pairs(make_table_definitions(spark, tables)).isEmpty()
    assert sum(comparisons) == 0


def test_finds_large_cluster_without_comparing_all_pairs(spark, comparisons):
    tables = {f"t{n}": {*range(12), 100 + n} for n in range(500)}
    clusters_df = cluster_similar_tables(make_table_definitions(spark, tables))
    assert to_multiset(clusters_df.select("group_object", "group_size")) == to_multiset(
        [("t0", 500)] * 500
    )
    assert sum(comparisons) < 10 * 500


def test_rejects_similarity_criteria_too_loose_for_exact_search():
    with pytest.raises(ValueError, match="at least three"):
        SimilarityCriteria(min_names=2)
