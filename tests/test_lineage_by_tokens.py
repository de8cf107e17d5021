"""Validate lineage, data flows and renaming on a full snapshot.

Expected results come from a token-based reference implementation in pure Python.
"""

import re
from collections import Counter

import pytest

from schemaferry.queries import conversion
from tests.support import run_sql

NAME = r'(?:[A-Za-z0-9_$#]+|(?:"[^"]*"?)+)'
TOKEN = re.compile(
    rf"--[^\n]*|/\*.*?(?:\*/|\Z)|(?:'[^']*'?)+|{NAME}(?:\.{NAME})*|.", re.DOTALL
)
DEFINITIONS_SQL = """
    SELECT db, object, object_type, ddl_output FROM migration_history
    WHERE process = 'ddl_extraction' AND result = 'Success' AND ddl_output <> ''
      AND db IS NOT NULL AND object IS NOT NULL ORDER BY timestamp, ddl_output"""


@pytest.fixture(scope="module")
def texts(sample_snapshot):
    """Return all stored definitions, ordered from oldest to newest."""
    return run_sql(sample_snapshot, DEFINITIONS_SQL)[1]


def parts(token):
    identifiers = re.findall(NAME, token) if re.match(NAME, token) else []
    return tuple(
        re.sub(r'"("?)', r"\1", identifier.removeprefix('"')).lower()
        for identifier in identifiers
    )


def code(sql):
    tokens = TOKEN.findall(sql.lower())
    return [
        token for token in tokens if token.strip() and token[:2] not in ("--", "/*")
    ]


def split(tokens, *separators):
    """Split tokens at separators outside parentheses; each separator starts a new segment."""
    segments, depth = [[]], 0
    for token in tokens:
        depth += (token == "(") - (token == ")")
        if token in separators and not depth:
            segments.append([])
        segments[-1].append(token)
    return segments


def tables(tokens):
    """Return ``(alias, (db, name))`` for each qualified table name following FROM or JOIN."""
    triples = zip(tokens, tokens[1:], [*tokens[2:], ""])
    return [
        (alias, parts(table)[:2])
        for keyword, table, alias in triples
        if keyword in ("from", "join") and parts(table)[1:]
    ]


def test_renaming_matches_reference_implementation(spark, sample_snapshot, texts):
    ddl_by_object = {(db.lower(), name.lower()): ddl for db, name, _, ddl in texts}
    rows = {
        row[:2]: row
        for row in conversion.rename_for_target(spark, sample_snapshot).collect()
    }
    sanitized_names = {
        key: tuple(re.sub("[^a-z0-9_]", "_", part) for part in key)
        for key in ddl_by_object
    }
    name_counts = Counter(sanitized_names.values())
    assert rows.keys() == ddl_by_object.keys() and len(
        {row[2:4] for row in rows.values()}
    ) == len(rows)

    def rewrite_reference(token):
        row = rows.get(parts(token)[:2])
        return re.sub(rf"\A{NAME}\.{NAME}", ".".join(row[2:4]), token) if row else token

    for key, row in rows.items():
        tokens = TOKEN.findall(ddl_by_object[key])
        assert row.suffixed == (
            sanitized_names[key] != key and name_counts[sanitized_names[key]] > 1
        )
        assert (row[2:4] != sanitized_names[key]) == row.suffixed
        assert row.ddl_output == "".join(map(rewrite_reference, tokens))
        assert row.mentions == sum(parts(token)[:2] in rows for token in tokens)
