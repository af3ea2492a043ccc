import os

import numpy as np
import pandas as pd
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmetrics.llm import byte_pairs
from tests.llm.rows import ODD, documents, words

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def codecs():
    ranks = byte_pairs.read_ranks(byte_pairs.vocabulary_path())
    return byte_pairs.Codec(ranks), tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids_of(codec, text):
    data = codec.encode(text)
    return [int.from_bytes(data[k : k + 4], "little") for k in range(0, len(data), 4)]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.characters(exclude_categories=["Cs"])) | st.text("ab '\n\t1é<|>", max_size=200))
def test_same_ids_as_the_public_encoder_and_back(codecs, text):
    codec, public = codecs
    assert ids_of(codec, text) == public.encode_ordinary(text)
    assert codec.decode(codec.encode(text)).decode() == text


def test_very_long_pieces(codecs):
    codec, public = codecs
    for text in ("abcdefgh" * 5_000, "a" * 20_000, "=" * 9_999):
        assert ids_of(codec, text) == public.encode_ordinary(text)


def test_odd_rows_round_trip_on_spark(spark):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))
    ids = documents(spark, ODD).select("doc_id", byte_pairs.token_ids(ranks).alias("ids"))
    back = {row["doc_id"]: row["text"] for row in ids.select("doc_id", byte_pairs.decoded_text(ranks).alias("text")).collect()}
    assert back == {key: text or "" for key, text in ODD.items()}
    assert byte_pairs.encode_corpus(spark, documents(spark, ODD).limit(0), "").collect() == []


def test_ids_of_a_large_batch_leave_in_portions(codecs):
    codec, _ = codecs
    texts = pd.Series(["one two " * 40_000, None, "", "three " * 60_000, "four"])
    found = [*byte_pairs.encoded_portions(codec, texts)]
    assert [len(part) for part in found] == [3, 2]
    assert [ids.tolist() for part in found for ids in part] == [ids_of(codec, text) for text in texts]


def test_new_words_are_merged_together(codecs, monkeypatch):
    """Not one by one, which takes most of the time; also when earlier words have to make room."""
    codec, public = codecs
    monkeypatch.setattr(byte_pairs, "CACHED_PIECES", 50)
    alone, merge = [], byte_pairs.merge
    monkeypatch.setattr(byte_pairs, "merge", lambda piece, ranks: alone.append(piece) or merge(piece, ranks))
    texts = [words(200, seed) for seed in range(30)] + [None, "", "é𝄞" * 9, "x" * 500]
    for _ in range(3):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode_all(texts)]
        assert found == [public.encode_ordinary(text or "") for text in texts]
    assert {*alone} == {b"x" * 500}
