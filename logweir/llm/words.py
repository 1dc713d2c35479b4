"""Vectorized word tokenization for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from logweir.llm import arrays

# Both separator sets are ASCII, so multi-byte characters are never split or modified.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts(NamedTuple):
    """Concatenated words for a batch of texts. The words of text ``i`` start at ``offsets[i]``.

    ``codes`` are indices into ``vocabulary``. ``starts`` and ``ends`` are byte offsets into the
    concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash per word. Unlike dictionary codes, hashes are stable across batches."""
        distinct = self.vocabulary.to_numpy(zero_copy_only=False)
        hashed = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
        return hashed.view(np.int64)[self.codes]


def build_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


def tokenize(texts: pa.Array, separators: bytes = NOT_ALPHANUMERIC) -> TokenizedTexts:
    """Split texts into words on the bytes in ``separators``, lowercasing A-Z."""
    utf8, text_offsets = arrays.bytes_and_offsets(texts)
    normalized = utf8.tobytes().translate(build_translation_table(separators))
    # Find the transitions between word and separator bytes. Words also break at text boundaries.
    is_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    next_is_word = np.append(is_word, False)
    prev_is_word = np.append(False, is_word)
    is_boundary = next_is_word != prev_is_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_is_word)
    ends = np.flatnonzero(is_boundary & prev_is_word)

    word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
    encoded = arrays.binary_array(
        word_bytes, arrays.lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, ends
    )
