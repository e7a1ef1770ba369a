"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in the
# vocabulary. The remaining bytes map, in order, to code points starting at U+0100.
_PRETOKENIZE_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Fall back to `tokenizers` for texts with characters whose class may differ between Unicode
# versions, or with very long whitespace or non-whitespace runs, which `tiktoken` handles poorly.
_FALLBACK_PATTERN = r"[^\x00-\x{052F}\x{2000}-\x{206F}\x{3000}-\x{30FF}\x{4E00}-\x{9FA5}]|\S{500}|\s{500}"

# `tokenizers` uses on the order of 100 bytes per character, so chunk long texts between words.
_CHUNK_CHARS = 100_000
_WORD_SEPARATOR = re.compile(r"(?<=\w) (?=\w)")


class TokenizerFile(NamedTuple):
    """A tokenizer file's `content`, serialized with the task so executors need no local copy.

    `is_ranked` is true for a plain byte-level BPE whose ids are its merge ranks. For such a
    vocabulary `tiktoken` produces the same ids four times as fast.
    """

    content: str
    is_ranked: bool

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text without truncation or added special tokens. Nulls yield no ids."""
        texts = texts.fill_null("")
        tiktoken_mask = np.zeros(len(texts), bool)
        if self.is_ranked:
            tiktoken_encoder, fallback_pattern = _build_tiktoken_encoder(self.content)
            tiktoken_mask = ~pc.match_substring_regex(texts, fallback_pattern).to_numpy(
                zero_copy_only=False
            )

        def encode(text: str, use_tiktoken: bool) -> np.ndarray:
            if use_tiktoken:
                return tiktoken_encoder.encode_to_numpy(text, disallowed_special=())
            chunks = _chunk_text(text) if self.is_ranked else [text]
            hf_encode = partial(
                _build_hf_tokenizer(self.content).encode, add_special_tokens=False
            )
            return np.concatenate(
                [np.array(hf_encode(chunk).ids, np.uint32) for chunk in chunks]
            )

        return list(map(encode, texts.to_pylist(), tiktoken_mask))


def load_tokenizer(path: str | None = None) -> TokenizerFile:
    """Load a local tokenizer file, defaulting to `DEFAULT_TOKENIZER` in `TOKENIZER_DIR`."""
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    return TokenizerFile(content, _is_ranked(content))


def _chunk_text(text: str) -> Iterator[str]:
    start = 0
    while separator := _WORD_SEPARATOR.search(text, start + _CHUNK_CHARS):
        yield text[start : separator.start()]
        start = separator.start()
    yield text[start:]


@lru_cache(maxsize=2)
def _build_hf_tokenizer(content: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _build_tiktoken_encoder(content: str) -> tuple[tiktoken.Encoding, str]:
    """Build the `tiktoken` encoder and a pattern for texts that must fall back to `tokenizers`."""
    config = json.loads(content)
    unprintable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = dict(enumerate(unprintable_bytes, start=0x100))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in _get_base_vocabulary(config).items()
    }
    added_token_patterns = (
        rf"\Q{token['content']}\E" for token in config["added_tokens"]
    )
    encoder = tiktoken.Encoding(
        "ranked", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoder, "|".join((_FALLBACK_PATTERN, *added_token_patterns))


def _get_base_vocabulary(config: dict) -> dict[str, int]:
    added_tokens = {token["content"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"]
    return {
        token: rank for token, rank in vocabulary.items() if token not in added_tokens
    }


@lru_cache(maxsize=2)
def _is_ranked(content: str) -> bool:
    """Check whether merging by token rank is equivalent to applying the merge list in order.

    This holds if merges produce strictly increasing ids and every token tokenizes to itself.
    """
    tokenizer = _build_hf_tokenizer(content)
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        config["normalizer"]
        or not expected_pre_tokenizer.items() <= pre_tokenizer.items()
    ):
        return False
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        return False
    if any(
        " " in token["content"] or token["rstrip"] for token in config["added_tokens"]
    ):
        return False
    vocabulary = _get_base_vocabulary(config)
    tokenize = tokenizer.model.tokenize
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    return (
        len(vocabulary) == 256 + len(merged_ids)
        and merged_ids == sorted(set(merged_ids))
        and all(len(tokenize(token)) == 1 for token in vocabulary)
    )
