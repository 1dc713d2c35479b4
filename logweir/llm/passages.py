"""Split texts into passages and extract language-independent features from each."""

import string

import numpy as np
import pyarrow as pa

from logweir.llm import arrays
from logweir.llm.attention import Bags
from logweir.llm.words import WHITE_SPACE, TokenizedTexts, tokenize

PASSAGE_WORDS = 48
WORD_BUCKETS = 32

# Byte categories for the frequency features. All other bytes, such as control codes, form one more.
_BYTE_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"'\"`-",
    b"()[]{}<>",
    b"|/\\_=",
    b"#$%&*+@^~",
)
_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, codes in enumerate(_BYTE_KINDS) if code in codes),
        len(_BYTE_KINDS),
    )
    for code in range(256)
)
_NUM_WORD_FEATURES = 8
NUM_STYLE_FEATURES = len(_BYTE_KINDS) + 1 + _NUM_WORD_FEATURES
NUM_FEATURES = NUM_STYLE_FEATURES + WORD_BUCKETS


def encode_passages(texts: pa.Array) -> Bags:
    """Encode each text as a bag with one row of ``NUM_FEATURES`` features per passage.

    Each text is split evenly into the fewest passages of at most ``PASSAGE_WORDS`` words. A text
    with no words produces a single all-zero passage.
    """
    words = tokenize(texts, WHITE_SPACE)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_idx = arrays.run_indices(passage_counts)
    passage_starts = (
        arrays.concat_ranges(0, passage_counts)
        * words.counts[text_idx]
        // passage_counts[text_idx]
    )
    offsets = np.append(words.offsets[text_idx] + passage_starts, len(words.codes))

    passage_idx = arrays.run_indices(np.diff(offsets))
    hashed_features = _sqrt_frequencies(
        passage_idx, words.hashes() % WORD_BUCKETS, len(text_idx), WORD_BUCKETS
    )
    features = [
        _byte_frequencies(texts, words, offsets),
        _word_features(words, offsets),
        hashed_features,
    ]
    return Bags(
        np.hstack(features).astype(np.float32),
        arrays.lengths_to_offsets(passage_counts),
    )


def _sqrt_frequencies(
    passage_idx: np.ndarray, kinds: np.ndarray, num_passages: int, num_kinds: int
) -> np.ndarray:
    """Return relative category frequencies per passage, square-rooted to emphasize rare ones."""
    counts = np.bincount(
        passage_idx * num_kinds + kinds, minlength=num_passages * num_kinds
    ).reshape(-1, num_kinds)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _byte_frequencies(
    texts: pa.Array, words: TokenizedTexts, offsets: np.ndarray
) -> np.ndarray:
    """Compute byte category features for each passage, from its first word through its last."""
    kinds = np.frombuffer(
        arrays.bytes_and_offsets(texts)[0].tobytes().translate(_KIND_OF_BYTE), np.uint8
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = words.starts[offsets[non_empty]]
    sizes = words.ends[offsets[non_empty + 1] - 1] - starts
    passage_kinds = kinds.take(arrays.concat_ranges(starts, sizes))
    return _sqrt_frequencies(
        np.repeat(non_empty, sizes),
        passage_kinds,
        len(offsets) - 1,
        len(_BYTE_KINDS) + 1,
    )


def _word_features(words: TokenizedTexts, offsets: np.ndarray) -> np.ndarray:
    """Compute features for passage length, word length, and repetition within the passage or text."""
    sizes = np.diff(offsets)
    passage_idx = arrays.run_indices(sizes)
    text_idx = arrays.run_indices(words.counts)
    lengths = words.ends - words.starts
    vocab_size = len(words.vocabulary) + 1
    prev_codes = np.where(
        arrays.is_run_start(text_idx), vocab_size - 1, np.roll(words.codes, 1)
    )
    bigrams, order = arrays.sort_with_indices(
        prev_codes.astype(np.int64) * vocab_size + words.codes
    )
    is_repeated_bigram = np.empty(len(order), bool)
    is_repeated_bigram[order] = ~(
        arrays.is_run_start(bigrams) | arrays.is_run_start(text_idx[order])
    )

    word_stats = (
        np.log(lengths),
        lengths <= 3,
        lengths >= 15,
        words.codes == prev_codes,
        is_repeated_bigram,
    )
    sums = [np.bincount(passage_idx, values, len(sizes)) for values in word_stats]
    term_passage_idx, _, term_counts = arrays.pair_counts(passage_idx, words.codes)
    sums.append(np.bincount(term_passage_idx, term_counts - 1, len(sizes)))
    sums.append(
        np.sqrt(
            np.bincount(term_passage_idx, term_counts * (term_counts - 1), len(sizes))
        )
    )
    return np.column_stack([np.log1p(sizes), *(sums / np.maximum(sizes, 1))])
