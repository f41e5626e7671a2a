"""Batch-encode texts to exactly the same token ids as `tokenizers`, but several times faster.

A byte-level BPE never merges across the boundary between a visible character and a following space.
Texts are therefore split at those boundaries, and each distinct fragment is encoded only once.
Short Latin-script fragments use `tiktoken`, which applies the same merges faster. All other
fragments, and all other tokenizer types, fall back to `tokenizers`.
"""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from claimcloak.llm.arrays import (
    to_binary_array,
    chunks,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)

# The byte-level BPE pre-tokenization pattern, and the bytes its vocabulary stores unmapped.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# These fragments start with a space and end with a visible character, so they concatenate safely.
PLAIN_FRAGMENT = r"^ [\x00-\x{24F}]*[!-~\x{C0}-\x{24F}]$"
PLAIN_FRAGMENT_BYTES = 256
BYTES_PER_CALL = 1 << 18


class TextEncoder:
    """Encodes texts without truncating them or adding special tokens.

    Args:
        tokenizer_json: Contents of a `tokenizers` JSON file.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._merger = None
        if _is_plain_byte_level(config):
            ranks = _build_byte_ranks(config["model"]["vocab"], self._added)
            self._merger = tiktoken.Encoding(
                "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and per-text offsets."""
        if self._merger is None:
            encoded = self._encode_each(texts.fill_null(""))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        fragments, text_offsets = _split_fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.string())
        is_plain = self._is_plain(distinct)
        plain_indices = np.flatnonzero(is_plain)
        fallback_indices = np.flatnonzero(~is_plain)
        encoded = pa.concat_arrays(
            [
                self._encode_plain(distinct.take(plain_indices)),
                self._encode_each(distinct.take(fallback_indices)),
            ]
        )
        inverse_order = np.empty(len(distinct), np.int32)
        inverse_order[np.concatenate([plain_indices, fallback_indices])] = np.arange(
            len(distinct)
        )
        ordered_ids = encoded.take(inverse_order[dict_encoded.indices.to_numpy()])
        return (
            ordered_ids.values.to_numpy(),
            ordered_ids.offsets.to_numpy()[text_offsets],
        )

    def _is_plain(self, fragments: pa.Array) -> np.ndarray:
        is_short = pc.less_equal(pc.binary_length(fragments), PLAIN_FRAGMENT_BYTES)
        is_plain = pc.and_(
            is_short, pc.match_substring_regex(fragments, PLAIN_FRAGMENT)
        )
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(fragments, token))
        return is_plain.to_numpy(zero_copy_only=False)

    def _encode_plain(self, fragments: pa.Array) -> pa.ListArray:
        """Encode the concatenated fragments, then split the token ids by fragment byte offsets."""
        data, offsets = flatten_bytes(fragments)
        parts = [np.empty(0, np.uint32)]
        for chunk in chunks(fragments, BYTES_PER_CALL):
            text = data[offsets[chunk.start] : offsets[chunk.stop]].tobytes().decode()
            parts.append(self._merger.encode_to_numpy(text, disallowed_special=()))
        ids = np.concatenate(parts)
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        parts, lengths = [np.empty(0, np.uint32)], []
        for chunk in chunks(texts, BYTES_PER_CALL):
            batch = texts[chunk].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            parts.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            lengths += map(len, ids)
        return to_list_array(
            np.concatenate(parts), lengths_to_offsets(np.array(lengths))
        )


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a visible character.

    Returns:
        The fragments and the per-text offsets into them.
    """
    data, offsets = flatten_bytes(texts)
    follows_visible = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 upwards are never whitespace.
    follows_visible |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = follows_visible & (data[2:] == 0x20)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a byte-level BPE with no extra options and token ids that follow merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in options)
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


def _build_byte_ranks(
    vocabulary: dict[str, int], added_tokens: list[str]
) -> dict[bytes, int]:
    """Map token bytes to token ids. The vocabulary stores unprintable bytes as U+0100 and above."""
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    codepoint_to_byte = dict(enumerate(unprintable, start=0x100))
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }
