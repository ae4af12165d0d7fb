"""Batched byte-level BPE tokenization, with a cache to avoid re-encoding repeated words."""

import json
import re
from itertools import chain

import numpy as np
import pandas as pd
from tiktoken import Encoding
from tokenizers import Tokenizer

from emberline.llm.words import byte_class, expand_ranges, hash_spans, offsets

# Pre-tokenization regex that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_CACHED_WORDS = 250_000


class WordCachingTokenizer:
    """Produces the same ids as `tokenizers` for the same file with `add_special_tokens=False`.

    Tokens never cross the boundary before a word's leading space, so texts are split there and the
    pieces are looked up in a cache. Cache misses use tiktoken, which merges several times faster,
    unless they may contain an added token or characters whose class varies by Unicode version.
    """

    def __init__(self, tokenizer_json: str):
        self._library = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        modifies_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
        if pre_tokenizer.get("type") != "ByteLevel" or modifies_text:
            raise ValueError(
                "the tokenizer must be byte-level BPE that leaves texts unchanged"
            )
        ranks = _build_token_ranks(config["model"]["vocab"])
        self._merger = Encoding(
            "", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

        added_prefixes = re.escape(
            b"".join(t["content"].encode()[:1] for t in config["added_tokens"])
        )
        # In UTF-8, all non-ASCII whitespace starts with 0xC2 or 0xE1-0xE3.
        self._word_start = byte_class(rb"[^%s\x00-\x20\xC2\xE1-\xE3]" % added_prefixes)
        self._plain = re.compile(
            rb" [^%s\x00-\x20\xC2\xE0-\xFF][^%s\xE0-\xFF]*"
            % (added_prefixes, added_prefixes)
        )
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data = b"".join([*texts, b" " * 8])
        bounds = offsets([len(text) for text in texts])
        is_split = np.frombuffer(data, np.uint8)[:-1] == ord(" ")
        is_split &= np.frombuffer(data.translate(self._word_start), bool)[1:]
        is_split[bounds - 1] = False
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)

        codes, hashes = pd.factorize(hash_spans(data, splits[:-1], splits[1:]))
        if len(self._known) > _MAX_CACHED_WORDS:
            self._forget()
        cache_idx = self._known.get_indexer(hashes)
        misses = np.flatnonzero(cache_idx < 0)
        word_idx = np.empty(len(hashes), np.int64)
        word_idx[codes] = np.arange(len(codes))
        spans = zip(
            splits[word_idx[misses]].tolist(), splits[word_idx[misses] + 1].tolist()
        )
        cache_idx[misses] = self._learn(
            hashes[misses], [data[start:end] for start, end in spans]
        )

        counts = np.diff(self._bounds)[cache_idx][codes]
        _, token_idx = expand_ranges(self._bounds[cache_idx][codes], counts)
        return self._ids[token_idx], offsets(counts)[np.searchsorted(splits, bounds)]

    def _forget(self) -> None:
        self._known = pd.Index([], np.uint64)
        self._ids, self._bounds = np.empty(0, "<u4"), offsets([])

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Encode and cache new words, and return their cache indices."""
        is_plain = np.array(
            [self._plain.fullmatch(word) is not None for word in words], bool
        )
        words = np.array(words, object)
        plain_words = words[is_plain].tolist()
        fallback_words = words[~is_plain]
        plain_ids = self._merger.encode_to_numpy(
            b"".join(plain_words).decode(), disallowed_special=()
        )
        bounds = np.searchsorted(
            offsets(self._token_bytes[plain_ids]), offsets([*map(len, plain_words)])
        )
        fallback_ids = [
            self._library.encode(w.decode(), add_special_tokens=False).ids
            for w in fallback_words
        ]

        order = np.argsort(~is_plain, kind="stable")
        cache_idx = len(self._known) + np.argsort(order)
        ends = np.concatenate(
            [bounds[1:], len(plain_ids) + offsets([*map(len, fallback_ids)])[1:]]
        )
        self._known = self._known.append(pd.Index(hashes[order]))
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate(
            [self._ids, plain_ids, np.fromiter(chain(*fallback_ids), "<u4")]
        )
        return cache_idx


def _build_token_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Map the raw bytes of each token to its rank.

    Byte-level vocabularies store printable bytes as is and remap the rest starting at U+0100.
    """
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    to_byte = {256 + i: byte for i, byte in enumerate(remapped)}
    return {
        token.translate(to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
