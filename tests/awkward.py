"""A small synthetic snapshot of edge cases: ties, nulls, unusual identifiers and irregular SQL."""

import random

from schemaferry import model
from tests.support import at, failure, logged, write_parquet

DBS = ["Sales", "SALES", "stock", "u1", "Ghost", "a.b", "Über", " "]
NAMES = [
    "t",
    "T",
    "a b",
    "a_b",
    'q"x',
    "c,d",
    "v.2",
    "1.50",
    "año",
    "AÑO",
    "nb ",
    "\ttab",
    "😀",
]
KINDS = "TTTVVMPFIt"
TYPES = ["table", "view", "udf"]

DATABASES = [
    ("root", "U", "root  "),
    ("Sales   ", "D", "root"),
    ("Sales", "U", "stock"),
    ("SALES", "D", "Sales"),
    ("stock", "D", "u1"),
    ("u1", "U", "root"),
    ("Über", "D", "nobody"),
    ("empty", "D", "ring1"),
    ("ring1", "d", "ring2"),
    ("ring2", "U", "ring3"),
    ("ring3", "U", "ring1"),
]

_WIDE_TABLE_COLUMNS = ", ".join(f"c{i} INTEGER" for i in range(9))
TABLE_TEXTS = [
    "CREATE SET TABLE x.y ,NO FALLBACK (a INTEGER NOT NULL, b DECIMAL(15, 4)) PRIMARY INDEX (a);",
    'create table x.y (A integer, B decimal(15,4) not\nnull) unique primary index pi ( B ,"A" );',
    'CREATE TABLE x."y (1)" ("w, (kg)" FLOAT, "say ""x""" CHAR (2), "UNIQUE" INT, lonely, "n" "q")',
    "CREATE MULTISET GLOBAL TEMPORARY TABLE x.y (a CHAR(1) CHARACTER SET LATIN TITLE 'NOT NULL',"
    " b BYTEINT TITLE 'it''s 1), or' CHECK (b IS NOT NULL), CONSTRAINT c UNIQUE (a, b),"
    " unique_id PERIOD(TIMESTAMP(6) WITH TIME ZONE), a DATE, primary key (a))"
    " PRIMARY INDEX (a) PARTITION BY RANGE_N(b BETWEEN 1 AND 9) UNIQUE INDEX (b);",
    f"CREATE TABLE x.y (a T{'(' * 12}1, 2{')' * 12} NOT NULL, b INT) PRIMARY INDEX (b",
    "CREATE TABLE x.y (a INTEGER, b VARCHAR(10) COMPRESS ('cut",
    "CREATE TABLE x.y /* (no) */ (a INT, -- it's, (a remark\n b INT NOT /* so */ NULL)",
    f"CREATE TABLE x.y ({_WIDE_TABLE_COLUMNS})",
    f"CREATE TABLE x.y ({_WIDE_TABLE_COLUMNS}, extra DATE)",
    f"CREATE TABLE x.y (more DATE, {_WIDE_TABLE_COLUMNS}, extra DATE, last DATE)",
    "no table here",
]

VIEW_PARTS = [
    "SEL a.x, sel_1, del$ FROM sales.t a",
    'JOIN "SALES"."a b" ON stock.T.col = 1.5',
    "-- Sales.a_b QUALIFY\n",
    "/* stock.t ' MINUS */",
    "WHERE x = 'it''s stock.a_b -- DEL' minus",
    'stock."q""x", u1."v.2", "Über"."AÑO"',
    'sales . t, sales.gone, "sel", Ghost.t',
    'stock."c,d" qualify QUALIFY',
    "stock.never_worked",
]
UNTERMINATED_SUFFIXES = [
    "",
    "",
    "",
    " 'open sales.t",
    " /* open sales.t",
    ' sales."open',
]

MESSAGES = [
    None,
    "",
    "[Error 12] a",
    "x\n[Error 7] b [Error 8]",
    "[Error x] [Error 12]",
    "late",
]
HOURS = [0, 0.5, 1, 18.4, 23.99, 24, 167, 168, 168.5, 169, 700, 1400, 1400.25, 2000]


def write_snapshot(folder, seed=7):
    rng = random.Random(seed)
    tables = {
        "source_databases": (model.DATABASES_SCHEMA, DATABASES),
        "source_objects": (model.DICTIONARY_SCHEMA, _make_dictionary_rows(rng)),
        "source_replies": (model.REPLIES_SCHEMA, _make_replies(rng)),
        "include_list": (
            model.LIST_SCHEMA,
            _make_list_entries(rng, ["Sales", "u1", "sTock", "empty"]),
        ),
        "exclude_list": (model.LIST_SCHEMA, _make_list_entries(rng, ["u1", "Über"])),
        "list_lines": (model.LIST_LINES_SCHEMA, _make_list_lines()),
        "migration_history": (model.HISTORY_SCHEMA, _history(rng)),
    }
    for name, (schema, rows) in tables.items():
        write_parquet(folder / f"{name}.parquet", schema, rows)
    return str(folder)


def _make_dictionary_rows(rng):
    timestamps = [None, at(-5), at(100), at(3000)]
    return [
        (
            db + padding,
            name + padding,
            rng.choice(KINDS),
            rng.choice(timestamps),
            rng.choice(timestamps),
        )
        for db in DBS
        for name in NAMES
        for padding in ("", "  ")
        if rng.random() < 0.5
    ]


def _make_replies(rng):
    texts = [
        None,
        [],
        [None, "b"],
        [""],
        ["a\r\nb\rc"],
        [TABLE_TEXTS[0]],
        [TABLE_TEXTS[1], "\r"],
    ]
    errors = [None, None, None, "", "[Error 5] busy"]
    return [
        (db, name, object_type, attempt, rng.choice(texts), rng.choice(errors))
        for db in DBS
        for name in NAMES
        for object_type in TYPES
        for attempt in (1, 2, 4)
        if rng.random() < 0.8
    ]


def _make_list_entries(rng, wildcard_dbs):
    types = ["table", "table", " view ", "udf", "Table", "index", "  ", "", None]
    qualified_names = [
        f"{db}.{name}" for db in DBS for name in NAMES if rng.random() < 0.4
    ]
    edge_cases = [
        None,
        "",
        "nodot",
        ".t",
        "Sales.",
        " Sales . t ",
        "Sales.t*",
        "stock.gone",
        "stock.a\nb",
    ]
    entries = [
        (entry, rng.choice(types))
        for entry in qualified_names + edge_cases + edge_cases
    ]
    return (
        entries + entries[:5] + [(f"{db}. *", rng.choice(types)) for db in wildcard_dbs]
    )


def _make_list_lines():
    files = {
        "plain.csv": [
            "object,object_type",
            "Sales.*,  ",
            "Sales.t,table",
            "Sales.t,table",
        ],
        "header only.csv": ["Object,object_type"],
        "_odd+name%20é.csv": [
            "  ",
            "",
            "Sales.first,table",
            '"stock.q""x",view,dropped',
            '"Sales.c,d","table"',
            "1.50",
            '"",',
            "\t",
            "#Sales.t,back\\slash",
            "object,object_type",
            "u1.*",
        ],
    }
    return [
        (name, 10 * n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]


def _history(rng):
    rows = [failure("Never_Worked", db="stock")]
    for _ in range(1500):
        object_type = rng.choices([*TYPES, "TABLE"], [8, 5, 1, 1])[0]
        process = rng.choices([*model.PROCESSES, "other"], [10, 5, 5, 1])[0]
        result = rng.choices(["Success", "Failure", "success"], [10, 7, 1])[0]
        ddl = " ".join(rng.sample(VIEW_PARTS, 2)) + rng.choice(UNTERMINATED_SUFFIXES)
        ddl = rng.choice(TABLE_TEXTS) if object_type == "table" else ddl
        row = logged(
            rng.choice([*NAMES, "*", None]),
            rng.choice(HOURS),
            db=rng.choices([*DBS, None], [8, 2, 8, 2, 1, 1, 1, 1, 1])[0],
            object_type=object_type,
            ddl_output=rng.choices([ddl, "", None], [8, 1, 1])[0],
            error_message=rng.choice(
                MESSAGES if result == "Failure" else [None] * 9 + ["odd"]
            ),
            pass_number=rng.choice([-2, -1, -1, 0, 0, 0, 1, 1, 2, 2]),
            process=process,
            catalog=rng.choice(["test", "live"]) if process == model.APPLY else "",
            result=result,
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows
