import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wearcast.llm import byte_bpe
from wearcast.llm.jobs import RANK_FILE

TOKENS = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
MODEL = byte_bpe.model_bytes(TOKENS)
CODEC = byte_bpe.ByteBpe(MODEL)
PEER = tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                         mergeable_ranks={token: rank for rank, token in enumerate(TOKENS)})


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from(list("  \n\t'sreé日　\x1c\x85")), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_same_ids_as_another_library(text):
    ids = CODEC.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == PEER.encode_ordinary(text)
    assert CODEC.decode(ids) == text.encode()


def test_memo_stays_small(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMO_WORDS", 5)
    codec = byte_bpe.ByteBpe(MODEL)
    for text in ("one two three four five six seven", "eight nine", "x " + "long" * 50_000):
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == PEER.encode_ordinary(text)
    assert len(codec.memo) <= 9


def test_odd_rows(spark):
    rows = [(1, None, b"x"), (2, "", b"x"), (2, "", b"x"), (3, "<|endoftext|> word " * 20_000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, decoded binary")
    out = sorted((r.doc_id, r.n_tokens) for r in byte_bpe.round_trip(docs, MODEL).collect())
    assert out == [(1, 0), (2, 0), (2, 0), (3, len(PEER.encode_ordinary(rows[3][1])))]
    assert byte_bpe.round_trip(docs.limit(0), MODEL).count() == 0
    checked = byte_bpe.encode_and_check(docs.withColumn("exact", F.lit("own")), MODEL).collect()
    assert sorted((r.doc_id, len(r.token_ids) // 4) for r in checked) == out and all(r.exact is True for r in checked)
    assert byte_bpe.encode_and_check(docs.limit(0), MODEL).count() == 0


def test_gaps_in_ranks_are_an_error(tmp_path):
    path = tmp_path / "ranks"
    path.write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gaps"):
        byte_bpe.read_ranks(str(path))
