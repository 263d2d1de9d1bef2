"""The encoder against the tokenizers library, on awkward strings and on whole documents."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkprep.llm import bpe


@pytest.fixture(scope="module")
def codec():
    return bpe.BpeCodec(bpe.tokenizer_definition())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def same(codec, library, text):
    ids = codec.encode(text)
    want = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == want, text
    assert codec.decode(ids).decode() == library.decode(want, skip_special_tokens=False)


def test_awkward_texts(codec, library):
    for text in ["", " ", "a", "aaaaaaaaaaaaaaa", "hahahahahaha !!!!!!!!", "I'll <|endoftext|>x<|startoftext|>",
                 "été ΣΑΣ İstanbul ſ K", "a\x1cb \x1f\x85c d　e", "日本語テキスト 한국어 😀👍🏽",
                 "12345 3.14 ½ ²", "---===___ ''' 't's", "\x00\x01", "don't DON'T", "</w> Ġ <|endoftext"]:
        same(codec, library, text)


def test_random_strings(codec, library):
    rng = random.Random(1)
    for _ in range(3000):
        same(codec, library, "".join(rng.choices("aaabenrstthi éß!.0'" if rng.random() < .5 else "aab", k=rng.randint(1, 25))))


def test_documents_match_the_library(spark, sf001, library):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in bpe.encode_documents(spark, sf001).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                          hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest())


def test_null_text_clashing_columns_and_empty_table(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "", "y")], "doc_id long, text string, n_tokens string")
    assert [r.n_tokens for r in bpe.encode_texts(df, bpe.tokenizer_definition(), keep_ids=True).collect()] == [0, 0, 0]
    assert bpe.encode_texts(df.limit(0), bpe.tokenizer_definition()).count() == 0
