"""Batch-encode texts to token ids with the ``tokenizers`` library."""

import os
import re
import string
from array import array
from collections.abc import Callable
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from wristflow.llm import batches
from wristflow.llm.tokens import split_words

ID_BYTES = 4

# Maps UTF-8 texts to the packed token ids of each text.
EncodeFn = Callable[[list[bytes]], list[bytes]]

_TEXTS_PER_CALL = 128
_PLAIN_WORD = re.compile(rb"[A-Za-z]+[.,]?")
_PLAIN_PROBES = [string.ascii_letters.encode(), b"The", b"end.", b"a,", b"I."]


def _encode_individually(tokenizer: Tokenizer, texts: list[bytes]) -> list[bytes]:
    decoded = [text.decode() for text in texts]
    encodings = tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _encode_in_batches(encode: EncodeFn, texts: list[bytes]) -> list[bytes]:
    chunks = (
        texts[i : i + _TEXTS_PER_CALL] for i in range(0, len(texts), _TEXTS_PER_CALL)
    )
    return list(chain.from_iterable(map(encode, chunks)))


def _make_delimited_encoder(delimiter: bytes, tokenizer: Tokenizer) -> EncodeFn:
    """Build an encoder that tokenizes a batch of words as one delimited text.

    It falls back to encoding words individually if the delimiter's ids also occur within a word.
    """
    [delimiter_ids] = _encode_individually(tokenizer, [delimiter])

    def encode(words: list[bytes]) -> list[bytes]:
        [joined_ids] = _encode_individually(tokenizer, [delimiter.join(words)])
        parts = joined_ids.split(delimiter_ids) if delimiter_ids else []
        is_valid = len(parts) == len(words) and not any(
            len(part) % ID_BYTES for part in parts
        )
        return parts if is_valid else _encode_individually(tokenizer, words)

    return partial(_encode_in_batches, encode)


def make_word_encoder(tokenizer: Tokenizer) -> EncodeFn:
    """Build a word encoder with a fast path that sends plain words straight to the model.

    Normalisation and pre-tokenization cost more than the model itself. For plain words (ASCII
    letters with an optional trailing comma or full stop), they often just lowercase and split off
    the punctuation. Every word goes through the full pipeline if the two paths disagree on the
    probe words, or if an added token could match inside a plain word.
    """
    bare_tokenizer = Tokenizer(tokenizer.model)
    bare_tokenizer.pre_tokenizer = WhitespaceSplit()
    encode_full = _make_delimited_encoder(b" \x01 ", tokenizer)
    encode_bare = _make_delimited_encoder(b" 0 ", bare_tokenizer)

    def encode_fast(words: list[bytes]) -> list[bytes]:
        return encode_bare(
            [word.lower().replace(b",", b" ,").replace(b".", b" .") for word in words]
        )

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    has_plain_token = any(
        re.fullmatch("[A-Za-z.,]+", content) for content in added_tokens
    )
    if has_plain_token or encode_fast(_PLAIN_PROBES) != encode_full(_PLAIN_PROBES):
        return encode_full

    def encode(words: list[bytes]) -> list[bytes]:
        plain_mask = list(map(bool, map(_PLAIN_WORD.fullmatch, words)))
        plain_ids = iter(encode_fast(list(compress(words, plain_mask))))
        other_ids = iter(
            encode_full(
                [word for word, is_plain in zip(words, plain_mask) if not is_plain]
            )
        )
        return [next(plain_ids if is_plain else other_ids) for is_plain in plain_mask]

    return encode


def make_text_encoder(
    tokenizer_json: str, by_word: bool
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts to a flat array of token ids with per-text offsets."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A task has one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode_texts = partial(_encode_in_batches, partial(_encode_individually, tokenizer))
    cached_encode = batches.BoundedCache(
        make_word_encoder(tokenizer) if by_word else encode_texts
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        inputs, text_offsets = (
            split_words(texts) if by_word else (texts, np.arange(len(texts) + 1))
        )
        data, byte_offsets = batches.get_bytes_and_offsets(cached_encode(inputs))
        return data.view(np.uint32), byte_offsets[text_offsets] // ID_BYTES

    return encode
