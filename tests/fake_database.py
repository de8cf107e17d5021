"""A fake DB-API client that returns scripted responses and logs every operation."""

import sys
from dataclasses import dataclass, field
from pathlib import Path
from uuid import uuid4

from pyspark import cloudpickle

from schemaferry.sources.connections import Connector, Credentials

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dummy credentials for tests.
CREDENTIALS = Credentials("test-reader", "not a real/password")


@dataclass(frozen=True)
class FakeDatabase:
    """Fake database whose ``script`` maps SQL substrings to rows to return or errors to raise."""

    journal: Path
    script: dict = field(default_factory=dict)

    def connector(self, max_sessions=2):
        self.journal.mkdir(exist_ok=True)
        return Connector(
            lambda credentials: _Connection(self), CREDENTIALS, max_sessions
        )

    def sessions(self):
        """Return each connection's logged operations, ordered by log file modification time."""
        files = sorted(self.journal.iterdir(), key=lambda file: file.stat().st_mtime_ns)
        return [file.read_text().split("\0")[:-1] for file in files]

    def statements(self):
        operations = [operation for session in self.sessions() for operation in session]
        return [
            operation for operation in operations if operation not in ("OPEN", "CLOSE")
        ]


class _Connection:
    def __init__(self, database):
        self._script = database.script
        self._file = database.journal / uuid4().hex
        self.act("OPEN")

    def act(self, operation):
        with self._file.open("a") as journal:
            journal.write(operation + "\0")
        response = next(
            (
                value
                for substring, value in self._script.items()
                if substring in operation
            ),
            None,
        )
        if isinstance(response, Exception):
            raise response
        return response

    def cursor(self):
        return _Cursor(self)

    def close(self):
        self.act("CLOSE")


class _Cursor:
    def __init__(self, connection):
        self._connection = connection
        self._rows = []
        self.description = None

    def execute(self, statement):
        rows = self._connection.act(statement)
        self._rows, self.description = list(rows or []), (
            None if rows is None else [("column",)]
        )

    def fetchall(self):
        return self.fetchmany(len(self._rows))

    def fetchmany(self, size):
        page, self._rows = self._rows[:size], self._rows[size:]
        return page

    def close(self):
        self._rows = []
