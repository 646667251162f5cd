import os
import random

import pytest
from corpus import frame, odd_texts
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulae.llm import bpe

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(TOKENIZER)
    found.no_truncation()
    found.no_padding()
    return found


def texts():
    rng = random.Random(5)
    alphabet = "aeiou tnrs'lT  \n\t.,!?09éß中\U0001f600́\x00 <|>"
    noise = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(400))) for _ in range(300)]
    special = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext", "I'll we've   they're\n\n  x's"]
    return odd_texts() + noise + special + ["é" * 5_000, "abcdefgh" * 40 + " end"]


def test_ids_and_texts_equal_the_tokenizers_library(spark, tokenizer):
    given = texts()
    rows = bpe.encode(frame(spark, given), decoded="again").collect()
    assert len(rows) == len(given)
    for row in rows:
        assert row.ids == tokenizer.encode(given[row.doc_id] or "", add_special_tokens=False).ids, row.doc_id
        assert row.again == (given[row.doc_id] or "")
    back = bpe.decode(bpe.encode(frame(spark, given))).select("doc_id", "decoded").collect()
    assert {r.doc_id: r.decoded for r in back} == {i: t or "" for i, t in enumerate(given)}


def test_decoding_ids_that_are_no_text(spark, tokenizer):
    lists = [[], None, [50256], [162], [162, 162, 109], [10**6, 64], [-1], [None, 64]]
    known = [[i for i in ids or [] if i is not None and 0 <= i < 50257] for ids in lists]
    rows = spark.createDataFrame(list(enumerate(lists)), "doc_id long, ids array<int>")
    got = {r.doc_id: r.decoded for r in bpe.decode(rows).collect()}
    assert got == {i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in enumerate(known)}


def test_other_columns_stay_and_empty_tables_work(spark):
    docs = frame(spark, ["a b"]).withColumn("ids", F.lit("old")).withColumn("decoded", F.lit(7))
    row = bpe.decode(bpe.encode(docs)).first()
    assert (row.source, row.decoded) == ("made-up", "a b")
    assert bpe.decode(bpe.encode(frame(spark, []))).count() == 0
