import os
import random
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from schemaferry.llm import queries, tokenization
from schemaferry.llm.pieces import (
    DEFAULT_MODEL,
    load_piece_model,
    find_piece_boundaries,
)
from schemaferry.llm.tokenization import decode, encode
from tests.llm.corpus import collect_by_id, documents, text
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def test_token_ids_match_sentencepiece(spark, model, library):
    rng = random.Random(7)
    pieces = model.table["piece"].to_pylist()
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(500)]
    texts += ["".join(rng.choices("aaeln  -=*\n\ré𠀀😀", k=40)) for _ in range(300)]
    texts += [f"{symbol * n}x{symbol * n}" for symbol in " -a=." for n in range(1, 40)]
    encoded = encode(documents(spark, enumerate(texts)), model, block_bytes=8000)
    assert collect_by_id(encoded, "token_ids") == dict(enumerate(library.encode(texts)))


def test_block_grouping_preserves_token_ids_without_extra_shuffle(
    spark, model, library, monkeypatch
):
    monkeypatch.setattr(tokenization, "_BLOCKS_PER_DISTRICT", 3)
    monkeypatch.setattr(tokenization, "_WORDS_PER_TASK", 200)
    texts = [text(seed, 40) for seed in range(60)]
    encoded = encode(documents(spark, enumerate(texts)), model, block_bytes=4000)
    with redirect_stdout(StringIO()) as plan:
        encoded.explain()
    assert plan.getvalue().count("- Exchange") == 2
    assert collect_by_id(encoded, "token_ids") == dict(enumerate(library.encode(texts)))


def test_long_unbroken_runs_match_sentencepiece(spark, model, library):
    rng = random.Random(11)
    texts = [
        prefix + unit * 700
        for unit in [*" -=a.", "ab", "ent"]
        for prefix in ("", "the", "x ")
    ]
    texts += [
        "".join(rng.choices(alphabet, k=1500)) for alphabet in ("acgt", "aeinrst", "-=")
    ]
    encoded = encode(documents(spark, enumerate(texts)), model)
    assert collect_by_id(encoded, "token_ids") == dict(enumerate(library.encode(texts)))


def test_appending_a_character_can_shift_all_piece_boundaries():
    word = "".join(map(chr, range(0x100, 0x161)))
    right_to_left_ranks = {word[i : i + 2]: len(word) - i for i in range(len(word) - 1)}
    assert list(find_piece_boundaries(word[:-1], right_to_left_ranks)) == [
        *range(0, len(word), 2)
    ]
    assert list(find_piece_boundaries(word, right_to_left_ranks)) == [
        0,
        *range(1, len(word) + 1, 2),
    ]


def test_edge_case_rows_round_trip(spark, model):
    texts = [None, "", " ", "  a ", "▁x", "<s>", "\0﻿", "a" * 100_000, text(1, 200_000)]
    docs = documents(spark, [*enumerate(texts), (None, "twice"), (None, "twice")])
    encoded = encode(docs, model)
    decoded = encoded.withColumn("text", decode("token_ids", model))
    columns = docs.drop("token_ids").columns
    assert to_multiset(decoded.select(columns)) == to_multiset(docs.select(columns))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_encode_handles_empty_and_null_input(spark, model, texts):
    docs = make_df(spark, "text string", [(content,) for content in texts])
    expected = [(None if content is None else [],) for content in texts]
    assert to_multiset(encode(docs, model)) == to_multiset(expected)


def test_decode_emits_replacement_character_for_invalid_tokens(spark, model, library):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [([1, *hello_ids, 2],), ([*hello_ids, None, -5, 10**6],), ([lead_byte_id],)]
    decoded = make_df(spark, "ids array<int>", rows).select(decode("ids", model))
    assert to_multiset(decoded) == to_multiset(
        [("hello",), ("hello" + "�" * 3,), ("�",)]
    )


def test_piece_encoding_query_matches_sentencepiece(spark, tiny_snapshot, library):
    texts = collect_by_id(queries.read_table(spark, tiny_snapshot, "documents"), "text")
    rows = queries.piece_encoding(spark, tiny_snapshot).collect()
    assert all(row.round_trip for row in rows)
    assert {r.doc_id: r.token_ids for r in rows} == {
        i: library.encode(t) for i, t in texts.items()
    }
