"""Test that word-by-word encoding produces the same token ids as tokenizing the full text."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC
from tokenizers.pre_tokenizers import WhitespaceSplit

from wristflow.llm.queries import PACKING_TOKENIZER
from wristflow.llm.tables import get_tokenizer_path
from wristflow.llm.token_ids import make_text_encoder

PARTS = [*"aZsé.,'0 \n\x01\u0301İ", "The", "ing", "<|endoftext|>", "<|ENDOFTEXT|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=30).map("".join), min_size=1, max_size=6
)


@pytest.fixture
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))


def assert_same_ids(encode, tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, offsets = encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("by_word", [True, False])
def test_encoder_matches_tokenizer_on_plain_and_edge_case_words(tokenizer, by_word):
    encode = make_text_encoder(tokenizer.to_str(), by_word)

    @given(TEXTS)
    @settings(deadline=None, max_examples=300)
    def check(texts):
        assert_same_ids(encode, tokenizer, texts)

    check()


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", NFC()),
        lambda tokenizer: setattr(tokenizer, "pre_tokenizer", WhitespaceSplit()),
        lambda tokenizer: tokenizer.add_tokens(["zorbl"]),
    ],
    ids=["keeps case", "keeps signs on words", "has a plain added token"],
)
def test_encoder_matches_tokenizer_with_custom_config(tokenizer, change):
    change(tokenizer)
    encode = make_text_encoder(tokenizer.to_str(), by_word=True)
    assert_same_ids(encode, tokenizer, ["The Zorblat, and a zorblat.", "", "x" * 5000])
