import os
import zlib

import numpy as np

from portolan.llm.token_store import read_tokens, token_offsets, write_tokens
from portolan.llm.tokens import Encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip(spark, tmp_path):
    rows = [(5, "one two", 1), (3, None, 2), (9, "über " * 30_000, 3), (None, "x", 4), (5, "one two", 5), (4, "", 6)]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, shard int"), str(tmp_path / "t"), TOKENIZER, 2)
    stored = read_tokens(spark, str(tmp_path / "t"))
    own, start = Encoder(TOKENIZER).tokenizer, 0
    got = {(r.start, r.doc_id): r for r in token_offsets(stored).collect()}
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 2]
        row = got.pop((start, doc_id))
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(np.asarray(ids, "<u4").tobytes()))
        start += len(ids)
    assert not got
    assert [r.ids for r in stored.where("doc_id = 4").collect()] == [[2]]


def test_empty_corpus(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t"), TOKENIZER, 2)
    assert token_offsets(read_tokens(spark, str(tmp_path / "t"))).count() == 0
