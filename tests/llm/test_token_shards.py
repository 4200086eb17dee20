import os
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm.queries import tokenize_documents
from ledgerloom.llm.token_shards import DEFAULT_TOKENIZER, TokenShards
from ledgerloom.llm.tokenizing import BatchEncoder
from ledgerloom.llm.wavelet import WaveletMatrix
from tests.llm.texts import random_text, table, with_clashing_columns

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "﻿",
    "\0",
    "<|endoftext|>",
    "<",
]
FRAGMENTS += ["a", "It", "'s", "'", "12", ".", ",", "a. ", "é", "ж", "日本", "😀", "—"]


def make_encoders(filename):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), BatchEncoder(tokenizer_json)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return make_encoders(request.param)


@pytest.fixture(scope="module")
def encode():
    tokenizer, _ = make_encoders(DEFAULT_TOKENIZER)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@pytest.mark.parametrize(
    ("length", "ids"),
    [(1, 1), (700, 1), (512, 2), (1024, 5), (3000, 256), (20_000, 70_000)],
)
def test_wavelet_matrix_queries_match_original_sequence(length, ids):
    sequence = np.random.default_rng(length).integers(0, ids, length) + 3
    sequence[::3] = 3
    matrix = WaveletMatrix.of(sequence)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == sequence.tolist()
    )
    for token in (0, 3, sequence[length // 2], sequence.max()):
        assert matrix.rank(token, np.arange(length + 1)).tolist() == [
            0,
            *np.cumsum(sequence == token),
        ]
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(sequence == token).tolist()
        )


def test_sample_documents_round_trip(spark, sample_dir, sample_documents, encode):
    encoded = {
        row["doc_id"]: np.array(encode(row["text"]), "<u4") for row in sample_documents
    }
    starts = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), crc32(ids))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]
    assert sorted(tokenize_documents(spark, sample_dir).collect()) == expected


def test_read_count_and_locate_handle_edge_case_rows_across_shards(
    spark, tmp_path, configure, encode
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id"),
        (-1, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, random_text("long", 60_000)),
    ]
    rows += [(doc_id, random_text(doc_id, 30)) for doc_id in range(3, 60)]
    docs_df = with_clashing_columns(table(spark, rows[::-1]), "part", "start", "ids")
    TokenShards.write(docs_df, str(tmp_path / "shards"), shard_bytes=900)
    shards = TokenShards(spark, str(tmp_path / "shards"))
    assert len(list((tmp_path / "shards").glob("*.parquet"))) > 10

    actual = shards.documents().orderBy("start").collect()
    assert [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (doc_id, encode(text)) for doc_id, text in rows
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )

    stream = [
        (token, doc_id, offset)
        for doc_id, text in rows
        for offset, token in enumerate(encode(text))
    ]
    counts = Counter(token for token, *_ in stream)
    top_token = counts.most_common(1)[0][0]
    assert dict(shards.counts([2, top_token, 50_256]).collect()) == {
        2: counts[2],
        top_token: counts[top_token],
        50_256: 0,
    }
    expected_occurrences = [
        (pos, *location)
        for pos, (token, *location) in enumerate(stream)
        if token == top_token
    ]
    assert sorted(shards.occurrences(top_token).collect()) == expected_occurrences
    positions = range(0, len(stream), 97)
    assert dict(shards.tokens_at([-1, *positions, len(stream)]).collect()) == {
        pos: stream[pos][0] for pos in positions
    }


def test_empty_input_produces_no_documents(spark, tmp_path):
    assert (
        TokenShards.write(table(spark, []), str(tmp_path / "shards"))
        .documents()
        .count()
        == 0
    )
