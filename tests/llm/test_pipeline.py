from pyspark.sql.types import StructType

import corpus_pipeline
from schemaferry.llm.pieces import load_piece_model
from schemaferry.llm.tokenization import decode
from tests.llm.corpus import CONFLICTING_COLUMNS, replace_words, generate_words, text
from tests.support import to_multiset, write_parquet


def write_corpus(folder, document_rows, labels, benchmark_items):
    extra_columns = CONFLICTING_COLUMNS.split()
    extra_columns_ddl = ", ".join(f"{name} string" for name in extra_columns)
    tables = {
        "documents": (
            f"doc_id long, text string, n_chars long, {extra_columns_ddl}",
            [(*row, None, *extra_columns) for row in document_rows],
        ),
        "labels": ("doc_id long, quality int", labels),
        "benchmark": ("item_id long, text string", benchmark_items),
    }
    for name, (schema, rows) in tables.items():
        write_parquet(folder / f"{name}.parquet", StructType.fromDDL(schema), rows)
    return str(folder)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    # The low-quality documents and the email address are synthetic test data.
    clean = [*((n, text(n, 80)) for n in range(60)), (None, text("no id", 80))]
    low_quality = [
        (n, "!! ".join(generate_words(n, 80)).upper()) for n in range(100, 130)
    ]
    low_quality += [(n, None if n % 2 else "") for n in range(130, 140)]
    labels = [(n, 1) for n in range(50)] + [(n, 0) for n in range(105, 138)]
    benchmark_text = text("item", 30)
    injected = [
        clean[0],
        (200, replace_words(generate_words(1, 80), {40})),
        (201, f"{text(201, 40)} {benchmark_text}"),
        (202, f"{text(202, 80)} a@b.example"),
    ]
    folder = write_corpus(
        tmp_path, clean + low_quality + injected, labels, [(1, benchmark_text)]
    )

    result = corpus_pipeline.run(spark, folder)
    decoded = result.select(
        "doc_id", decode("token_ids", load_piece_model()), "n_chars", "row"
    )
    expected = [*clean, (202, f"{text(202, 80)} <EMAIL>")]
    assert to_multiset(decoded) == to_multiset(
        (n, content, len(content), "row") for n, content in expected
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).count() == 0
