"""Vectorized whitespace tokenization and hashing of words and word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from claimcloak.llm.arrays import flatten_bytes, lengths_to_offsets, get_run_positions

# The increment and the two multipliers of the SplitMix64 generator. All three are odd.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Attributes:
        data: The concatenated UTF-8 bytes of all texts.
        text_offsets: Text `i` is `data[text_offsets[i]:text_offsets[i + 1]]`.
        starts: The start byte offset of each word (inclusive).
        ends: The end byte offset of each word (exclusive).
        bounds: Text `i` contains words `bounds[i]` (inclusive) to `bounds[i + 1]` (exclusive).
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D). Null texts have no words."""
    data, offsets = flatten_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return TokenizedTexts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: TokenizedTexts, *, fold_case: bool = False) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word; `fold_case` lowercases ASCII first."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    if fold_case:
        padded |= ((padded >= ord("A")) & (padded <= ord("Z"))) * np.uint8(0x20)
    uint64_view = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))
    lengths = words.ends - words.starts
    hashes = mix64(uint64_view[words.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_words = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_words] - 1) // 8
    run_idx, block_idx = get_run_positions(num_extra_blocks)
    word_idx = long_words[run_idx]
    byte_offsets = 8 * (block_idx + 1)
    blocks = uint64_view[words.starts[word_idx] + byte_offsets]
    blocks &= LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    block_hashes = mix64(blocks ^ mix64(byte_offsets.view(np.uint64)))
    hashes[long_words] += np.add.reduceat(
        block_hashes, lengths_to_offsets(num_extra_blocks)[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64))


def compute_rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int | np.ndarray, base: int = GOLDEN
) -> np.ndarray:
    """Compute Rabin-Karp hashes, modulo 2^64, of the `width`-word windows beginning at `starts`.

    Each hash comes from the difference of two prefix sums, so the cost doesn't depend on the
    width. The base must be odd.
    """
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(base, len(hashes)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(base, -1, 1 << 64), len(hashes))
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(MIX_1)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(MIX_2)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
