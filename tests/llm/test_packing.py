"""Tests for sequence packing: exact token round trips and sequence counts against best-fit decreasing."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hourgrid.llm import queries
from hourgrid.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_patterns,
)
from hourgrid.llm.tables import with_row_order
from hourgrid.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    read_texts,
)


def count_best_fit_sequences(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if best_fit := min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        ):
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return len(remaining_capacities)


def count_planned_sequences(lengths: list[int], capacity: int) -> int:
    patterns = plan_patterns(Counter(lengths), capacity)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.sequences > 0 and 0 < sum(pattern.pieces.elements()) <= capacity
        packed_counts.update(
            {
                length: count * pattern.sequences
                for length, count in pattern.pieces.items()
            }
        )
    assert packed_counts == Counter(lengths)
    return sum(pattern.sequences for pattern in patterns)


def test_plans_pack_each_piece_once_and_use_no_more_sequences_than_best_fit():
    rng, savings = random.Random(1), []
    for _ in range(100):
        capacity = rng.randint(1, 120)
        low, high = sorted(rng.choices(range(1, capacity + 1), k=2))
        lengths = [
            rng.randint(math.ceil(low / 2), high) for _ in range(rng.randrange(200))
        ]
        savings.append(
            count_best_fit_sequences(lengths, capacity)
            - count_planned_sequences(lengths, capacity)
        )
    assert min(savings) == 0 and sum(savings) > 0


def test_packing_pairs_and_triples_outperforms_best_fit():
    lengths = [51, 27, 26, 23, 23] * 6
    assert (
        count_planned_sequences(lengths, 100),
        count_best_fit_sequences(lengths, 100),
    ) == (9, 11)


def test_plan_size_does_not_grow_with_piece_count():
    rng = random.Random(2)
    assert (
        len(
            plan_patterns(
                {length: rng.randrange(10**12) for length in range(1, 257)}, 256
            )
        )
        < 4 * 256
    )


@pytest.mark.parametrize(
    ("file", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(spark, file, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(rng, 3000),
        "It's ΟΔΟΣ é ́x <|endoftext|> \x1c1,5",
    ]
    texts += [generate_text(rng, rng.randrange(12)) for _ in range(40)]
    doc_ids = [None, 7, *range(len(texts))]
    docs = documents(spark, ["no id", texts[7], *texts], doc_ids)

    packed_df = pack_documents(
        docs, Vocabulary(path, end_id=1, by_word=by_word), capacity=64
    )

    sequences = [
        np.frombuffer(row["ids"], "<u4").tolist()
        for row in collect_sorted(assemble_sequences(packed_df), "sequence_id")
    ]
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length]),
        )
        for row in packed_df.collect()
    )
    input_texts = [row.text or "" for row in docs.collect()]
    encodings = Tokenizer.from_file(path).encode_batch(
        input_texts, add_special_tokens=False
    )
    assert actual == Counter(
        (doc_id, start // 64, start, (*encoding.ids, 1)[start : start + 64])
        for doc_id, encoding in zip(doc_ids, encodings)
        for start in range(0, len(encoding.ids) + 1, 64)
    )
    assert max(map(len, sequences)) == 64


def test_corpus_sequence_count_is_near_optimal(spark, small_data):
    texts = read_texts(small_data)
    encodings = Tokenizer.from_file(queries.load_word_vocabulary().path).encode_batch(
        texts, add_special_tokens=False
    )
    pieces = queries.packed_sequences(spark, small_data).collect()
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            np.array([*encodings[row.doc_id].ids, 1], "<u4")[row.start :][:4096]
        )
    assert (
        len({row.sequence_id for row in pieces})
        <= math.ceil(sum(len(encoding) + 1 for encoding in encodings) / 4096) + 1
    )


@pytest.fixture
def falling_ids(spark, tmp_path):
    """Return documents stored in descending ID order. Later files are larger, so Spark reads them first."""
    rng = random.Random(4)
    for file_index, doc_ids in enumerate(
        [range(3000, 2500, -1), range(2500, 1500, -1), range(1500, 0, -1)]
    ):
        table = pa.table(
            {"doc_id": doc_ids, "text": ["a " * rng.randrange(12) for _ in doc_ids]}
        )
        pq.write_table(table, tmp_path / f"part-{file_index}.parquet")
    return spark.read.parquet(str(tmp_path))


def test_sequences_follow_document_storage_order(falling_ids):
    packed = (
        pack_documents(falling_ids, queries.load_word_vocabulary(), capacity=16)
        .toArrow()
        .to_pydict()
    )
    assert list(packed) == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert set(packed["sequence_id"]) == set(
        range(count_planned_sequences(packed["length"], 16))
    )
    assert np.corrcoef(packed["doc_id"], packed["sequence_id"])[0, 1] < -0.99


def test_with_row_order_preserves_input_order_after_join(falling_ids):
    joined_df = falling_ids.join(falling_ids.select("doc_id"), "doc_id").orderBy(
        "doc_id"
    )
    assert [
        row.doc_id for row in with_row_order(joined_df, "key").orderBy("key").collect()
    ] == list(range(1, 3001))


@pytest.mark.parametrize("length", ["NULL", "0", "9"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(
            spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, bigint({length}) AS length"),
            capacity=8,
        )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        documents(spark, []), queries.load_word_vocabulary()
    ).isEmpty()
