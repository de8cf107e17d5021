import random

import pytest

from schemaferry.model import DICTIONARY_SCHEMA, LIST_LINES_SCHEMA, LIST_SCHEMA
from schemaferry.operators.spelling import suggest_names
from schemaferry.sources.list_files import (
    create_list,
    read_list,
    read_list_folder,
    write_list,
    write_list_lines,
)
from tests.support import to_multiset, make_df, settings, task_totals


def test_unset_path_returns_empty_list_with_expected_schema(spark):
    for path in (None, ""):
        assert read_list(spark, path).schema == LIST_SCHEMA
        assert read_list_folder(spark, path).columns == [
            "list_file",
            "object",
            "object_type",
        ]
        assert read_list_folder(spark, path).isEmpty()


def test_reads_malformed_csv_without_normalizing_values(spark, tmp_path):
    malformed_csv = 'Object,x\r\n1.50,  \r\n\r\n"stray,quote\r\ndb.t,view,x\r\n'
    (tmp_path / "a b+c.csv").write_text(malformed_csv)
    assert to_multiset(read_list_folder(spark, str(tmp_path))) == to_multiset(
        ("a b+c.csv", *entry)
        for entry in [("1.50", "  "), ("stray,quote", None), ("db.t", "view")]
    )


def test_names_with_special_characters_round_trip(spark, tmp_path):
    rng = random.Random(1)
    names = [
        "".join(rng.choices('a.,"\\ \t\n\r#é😀', k=rng.randint(1, 5)))
        for _ in range(600)
    ]
    entries = [*zip(names, reversed(names)), (None, None), ("object", "object_type")]
    write_list(create_list(spark, entries), str(tmp_path / "list"))
    assert to_multiset(read_list(spark, str(tmp_path / "list"))) == to_multiset(entries)


def test_written_list_is_readable_after_manual_edit(spark, tmp_path):
    write_list(
        make_df(spark, LIST_SCHEMA, [("db.t", "table")]).coalesce(1),
        str(tmp_path / "list"),
    )
    [csv_file] = (tmp_path / "list").glob("*.csv")
    csv_file.write_text(csv_file.read_text().replace("db.t", "db.u"))
    assert to_multiset(read_list(spark, str(tmp_path / "list"))) == to_multiset(
        [("db.u", "table")]
    )


def test_long_list_is_split_into_part_files_without_data_loss(spark, tmp_path):
    lines = [
        ("big.csv", line_number, f"db.t{line_number},table")
        for line_number in range(25)
    ]
    lines_df = make_df(spark, LIST_LINES_SCHEMA, lines)
    write_list_lines(lines_df, str(tmp_path / "x"), lines_per_piece=10)
    assert len(list(tmp_path.rglob("part-*"))) == 3
    assert to_multiset(read_list_folder(spark, str(tmp_path / "x"))) == to_multiset(
        ("big.csv", f"db.t{line_number}", "table") for line_number in range(1, 25)
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("crowd_size", [500, 1, 100])
def test_suggestions_match_brute_force(spark, crowd_size):
    rng, alphabet = random.Random(2), "abB_É😀"
    names = {"".join(rng.choices(alphabet, k=rng.randint(1, 16))) for _ in range(120)}
    names |= {f"daily_sales_snapshot_{rng.randrange(10**7)}" for _ in range(40)}

    def misspell(name):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(name))
            name = (
                name[:position]
                + rng.choice(["", *alphabet])
                + name[position + rng.randint(0, 1) :]
            )
        return name

    input_names = {misspell(name) for name in sorted(names) * 4} - {""}
    expected = [("other", "a", None, None)]
    for name in input_names - names:
        distance, best_match = min(
            (edit_distance(name.lower(), c.lower()), c) for c in names
        )
        expected.append(
            ("db", name, best_match, distance)
            if distance <= 2
            else ("db", name, None, None)
        )

    entries = [(f"db.{name}", None) for name in input_names] + [
        ("other.a", None),
        ("db.*", None),
    ]
    dictionary_df = make_df(
        spark, DICTIONARY_SCHEMA, [("db", name, "I", None, None) for name in names]
    )
    suggestions_df = suggest_names(
        make_df(spark, LIST_SCHEMA, entries), dictionary_df, crowd_size
    )
    assert to_multiset(suggestions_df) == to_multiset(expected)


@pytest.mark.parametrize("databases", [1, 20])
def test_suggestions_avoid_shuffling_all_name_signatures(spark, databases):
    rng = random.Random(3)
    names = [
        (f"db{n % databases}", "".join(rng.choices("abcdefgh", k=24)))
        for n in range(4000)
    ]
    expected = [
        (db, "x" * edits + name[edits:], name, edits)
        for db, name in names[:20]
        for edits in (1, 2)
    ]
    entries_df = make_df(
        spark, LIST_SCHEMA, [(f"{db}.{name}", None) for db, name, *_ in expected]
    )
    dictionary_df = make_df(
        spark, DICTIONARY_SCHEMA, [(*name, "T", None, None) for name in names]
    )
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), task_totals(spark) as metrics:
        assert to_multiset(suggest_names(entries_df, dictionary_df)) == to_multiset(
            expected
        )
    assert metrics["shuffleWriteRecords"] < 20 * len(names)
