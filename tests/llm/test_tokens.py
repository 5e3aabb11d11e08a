import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from leadflow.llm import jobs, packing, tokens
from leadflow.llm.packing import PackingRules, Piece, pack_best_fit, pack_documents
from leadflow.llm.token_store import StorageLayout, TokenStore
from leadflow.llm.tokens import DEFAULT_VOCABULARY, Encoder, Vocabulary
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    texts,
)

FRAGMENTS = [
    *"aZ1éß×жΩ'.,!#<|  \n\n\t\0\x1c\x85\xa0\u1680\u2003\u2029\u205f\u3000語😀",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def coders(name=DEFAULT_VOCABULARY):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json, end_id=1)


def compute_reference_token_ids(text, end_id=1, name=DEFAULT_VOCABULARY):
    return [*coders(name)[0].encode(text or "", add_special_tokens=False).ids, end_id]


def compute_reference_checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
def test_encoder_matches_reference_tokenizer(name, values):
    ids, offsets = coders(name)[1].encode(texts(*values))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        compute_reference_token_ids(text, name=name) for text in values
    ]


def test_encoder_matches_reference_for_all_fast_path_characters():
    text = " ".join(
        f"a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x600)
    )
    assert coders()[1].encode(texts(text))[0].tolist() == compute_reference_token_ids(
        text
    )


def test_encoder_matches_reference_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 200)
    assert all(
        coders()[1].encode(texts(generate_text(n, 50)))[0].tolist()
        == compute_reference_token_ids(generate_text(n, 50))
        for n in range(4)
    )


def get_packed_lengths(lengths, **rules):
    pieces = (Piece(n, 0, length, np.zeros(length)) for n, length in enumerate(lengths))
    return [
        [len(piece.ids) for piece in window.pieces]
        for window in pack_best_fit(pieces, PackingRules(**rules))
    ]


def test_packing_selects_best_fit_and_emits_fullest_window():
    assert get_packed_lengths(
        [5, 7, 2, 8], capacity=10, open_windows=2, max_gap=10
    ) == [[7, 2], [8], [5]]


def test_window_exceeding_max_gap_is_filled_before_emitting():
    assert get_packed_lengths([6, 7, 8], capacity=10, open_windows=2, max_gap=1)[0] == [
        7,
        3,
    ]


def test_most_documents_within_capacity_are_not_split():
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(5000)]
    windows = get_packed_lengths(lengths)

    assert sum(map(sum, windows)) == sum(lengths) > 0.99 * 2048 * len(windows)
    assert sum(map(len, windows)) < 1.15 * len(lengths)


def test_packed_sequences_contain_each_token_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "MERGE_WINDOWS", 2)
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(n, 3 * n)) for n in range(40)
    ]
    rules = PackingRules(capacity=200, open_windows=4, max_gap=5, pad_id=-1)
    sequences = pack_documents(
        documents(spark, rows, 5), Vocabulary(spark, 1), rules
    ).collect()

    packed = Counter()
    for sequence in sequences:
        end_offsets = list(accumulate(piece.length for piece in sequence.pieces))
        assert [piece.offset for piece in sequence.pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] == sequence.n_tokens <= 200
        assert set(sequence.input_ids[sequence.n_tokens :]) <= {-1}
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            ids = sequence.input_ids[offset : offset + length]
            packed.update(
                (doc_id, doc_tokens, *indexed_token)
                for indexed_token in enumerate(ids, start)
            )

    encoded = [(doc_id, compute_reference_token_ids(text)) for doc_id, text in rows]
    assert packed == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens < 195 for sequence in sequences) <= 1


@pytest.mark.parametrize(("n_tokens", "padded"), [(3, 2048), (4, 4)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, n_tokens, padded):
    (sequence,) = pack_documents(
        documents(spark, [(1, "")] * n_tokens, 1), Vocabulary(spark, 1)
    ).collect()
    assert (sequence.n_tokens, len(sequence.input_ids)) == (n_tokens, padded)


@pytest.mark.parametrize(
    ("encoding", "named"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_requested_layout(spark, tmp_path, encoding, named):
    docs = documents(spark, [(n, generate_text(n, 300)) for n in range(400)])
    TokenStore(spark, tmp_path).write(
        docs,
        Vocabulary(spark, 2),
        StorageLayout(encoding, row_group_bytes=2**15, page_rows=4),
    )

    footer = pq.read_metadata(
        max(tmp_path.glob("tokens/*.parquet"), key=os.path.getsize)
    )
    ids_column = footer.row_group(0).column(4)
    assert footer.num_row_groups > 1
    assert (
        named in " ".join(ids_column.encodings)
        and ids_column.has_column_index
        and ids_column.has_offset_index
    )


def test_store_round_trip_and_selective_reads(session_with, tmp_path):
    spark = session_with({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_edge_case_rows() + [(200 - n, generate_text(n, n)) for n in range(60)]
    store = TokenStore(spark, tmp_path)
    store.write(
        documents(spark, rows), Vocabulary(spark, 2), StorageLayout(page_rows=2)
    )

    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    token_stream = [token_id for row in stored_rows for token_id in row.ids]
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == Counter(
        (doc_id, *compute_reference_token_ids(text, 2)) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(row.ids) for row in stored_rows)
    )

    for start, stop in [
        (0, 1),
        (stored_rows[20].start, stored_rows[50].start + 1),
        (9, 9),
        (len(token_stream) - 3, len(token_stream) + 5),
    ]:
        range_rows = sorted(
            store.token_range(start, stop).collect(), key=lambda row: row.start
        )
        assert [token_id for row in range_rows for token_id in row.ids] == token_stream[
            start:stop
        ]
    assert "ids" not in store.metadata()._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, rows), Vocabulary(spark, 2))


def test_job_checksums_match_reference(spark, small_data):
    corpus = dict(read_table_rows(small_data, "documents", "doc_id", "text"))
    checksums = {
        row.doc_id: row.ids_crc32
        for row in jobs.token_files(spark, small_data).collect()
    }
    assert checksums == {
        doc_id: compute_reference_checksum(compute_reference_token_ids(text, 2))
        for doc_id, text in corpus.items()
    }

    token_counts = defaultdict(int)
    for piece in sorted(jobs.packed_pieces(spark, small_data).collect()):
        ids = compute_reference_token_ids(corpus[piece.doc_id])
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == compute_reference_checksum(
            ids[piece.start :][: piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(compute_reference_token_ids(text))
        for doc_id, text in corpus.items()
    }
