import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from portolan.llm.tokens import Encoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ENCODERS = {name: Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name), kept_pieces=50) for name in FILES}


TOKENIZERS = {name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in FILES}


def plain(name, text):
    return np.asarray(TOKENIZERS[name].encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from(" \n\t'sé.ab1ÉΣßl\x01\x85́ 　中<|>"), max_size=30), max_size=4))
def test_pieces_give_the_ids_of_the_whole_text(name, texts):
    assert list(ENCODERS[name].encode(texts)) == [plain(name, x) for x in texts]


@pytest.mark.parametrize("name", FILES)
def test_documents(name, tiny):
    import pyarrow.parquet as pq

    texts = pq.read_table(f"{tiny}/documents.parquet", columns=["text"])["text"].to_pylist() + ["", "<|endoftext|> it's", "end <|endoftext|> of<|endoftext|>text [UNK] a[UNK] <|endoftext|>\n<|endoftext|>  x"]
    assert list(ENCODERS[name].encode(texts)) == [plain(name, x) for x in texts]


def test_plain_pieces_take_the_short_way():
    assert [ENCODERS[name].style for name in FILES] == ["blanks kept", "lower case, no blanks"]


def test_a_word_is_encoded_once_whatever_signs_follow():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokens = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
        list(tokens.encode(["a thorreou, an élanre!"]))
        assert {"thorreou", "élanre"} <= set(tokens.known)
        texts = ["a thorreou an Élanre? thorreou's thorreou.\nThorreou, слово (x) 12 <b>"]
        assert list(tokens.encode(texts)) == [np.asarray(tokens.tokenizer.encode(x, add_special_tokens=False).ids, "<u4").tobytes() for x in texts]
