from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from emberline.llm.bpe import vocabulary
from emberline.llm.token_counts import PrefixCounts, count_tokens, tokenizer_file
from emberline.llm.token_ids import encode_documents
from tests.llm.samples import ODD, documents, prose

TEXTS = [*ODD, *(prose(i, 300, "aehtinos'é.,1") for i in range(20))]


@pytest.fixture(scope="module")
def library():
    assert os.environ["TOKENIZER_DIR"]
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


def test_counts_ids_and_decoding_equal_the_library(spark, library):
    want = [library.encode(x or "", add_special_tokens=False).ids for x in TEXTS]
    docs = documents(spark, TEXTS)
    counts = {x.doc_id: x for x in count_tokens(docs, tokenizer_file("word_bpe_49k.json"), limit=100).collect()}
    coded = {x.doc_id: x for x in encode_documents(docs, tokenizer_file("word_bpe_49k.json"), decode=True).collect()}
    for i, ids in enumerate(want):
        assert (counts[i].n_tokens, counts[i].over_limit) == (len(ids), len(ids) > 100)
        assert np.frombuffer(coded[i].token_ids, "<u4").tolist() == ids
        assert coded[i].decoded == library.decode(ids, skip_special_tokens=False)
        cut = (TEXTS[i] or "").encode()[: counts[i].fitting_bytes].decode()
        assert len(library.encode(cut, add_special_tokens=False).ids) <= 100


def test_every_prefix_is_counted(library):
    text = "The thousandth it's <b>naïve</b> answer, don't"
    known = PrefixCounts(text, vocabulary(library.to_str()))
    for end in range(len(text) + 1):
        assert known.count(len(text[:end].encode())) == len(library.encode(text[:end], add_special_tokens=False).ids), text[:end]


def test_no_documents(spark):
    assert count_tokens(documents(spark, []), tokenizer_file("word_bpe_49k.json")).count() == 0
