"""Encoding by words against the sentencepiece library, on made-up texts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from growlake.llm.encoding import tokenizer_file
from growlake.llm.pieces import WordTable, decode_pieces, encode_pieces

TEXTS = [
    None, "", " ", "   ", "a  b", "  lead", "trail ", "trail  ", "a\nb", "a \n\n b\n", "\n", "\ta\r\nb", "x▁y▁", "▁", "<s> hi </s> <unk>",
    "é ́  　 \U0001f600\U0001f600", "\x00 \x1c\x85", "1234,5 ﬁ ß", "The same text.", "The same text.", "a" * 5000, "many words here " * 9000,
]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def test_ids_and_texts_equal_the_library(spark, processor):
    path = tokenizer_file("piece_bpe_32k.model")
    documents = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(TEXTS)], "doc_id int, text string, ids string")
    found = {row.doc_id: row for row in decode_pieces(encode_pieces(documents, path), path).collect()}
    for i, text in enumerate(TEXTS):
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == processor.decode(ids)
    assert encode_pieces(documents.where("doc_id < 0"), path).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab é▁ \n\t.1　\x00"), max_size=30))
def test_any_mix_of_blanks_and_markers(text):
    table = test_any_mix_of_blanks_and_markers.__dict__.setdefault("table", WordTable(tokenizer_file("piece_bpe_32k.model"), limit=50))
    assert np.frombuffer(table.encode(text), "<u4").tolist() == table.processor.encode(text, add_bos=True, add_eos=True)
