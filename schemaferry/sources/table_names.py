"""Parse catalog table names and quote them for safe use in SQL statements."""

import re
from dataclasses import dataclass

_NAME_PART = r"(?:\w+|`(?:[^`]|``)+`)"


@dataclass(frozen=True)
class TableName:
    """``database.table`` or ``catalog.database.table``. As a string, every part is quoted."""

    parts: tuple[str, ...]

    @classmethod
    def parse(cls, name: str) -> "TableName":
        """Parse a qualified table name whose parts are unquoted or backtick-quoted identifiers."""
        if not re.fullmatch(rf"{_NAME_PART}(?:\.{_NAME_PART}){{1,2}}", name):
            raise ValueError(
                f"expected database.table or catalog.database.table, got {name!r}"
            )
        parts = re.findall(_NAME_PART, name)
        return cls(
            tuple(p[1:-1].replace("``", "`") if p[0] == "`" else p for p in parts)
        )

    @property
    def database(self) -> str:
        """The quoted database name, qualified with its catalog if there is one."""
        return _quote_identifier(self.parts[:-1])

    def sibling(self, suffix: str) -> "TableName":
        """Return the name ``<table>_<suffix>`` in the same database."""
        return TableName((*self.parts[:-1], f"{self.parts[-1]}_{suffix}"))

    def __str__(self) -> str:
        return _quote_identifier(self.parts)


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(parts: tuple[str, ...]) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
