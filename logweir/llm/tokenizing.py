"""Batch tokenization that produces exactly the same ids and spans as the tokenizers library.

A BPE model never merges across pre-tokenizer boundaries, and most words in a corpus repeat. Texts
are therefore split at positions guaranteed to be such boundaries, each distinct fragment is
tokenized once, and numpy reassembles the results in text order. Single-word fragments are passed
directly to the BPE model, which is much faster than running the full tokenizer pipeline.
"""

import json
import os
from collections.abc import Callable
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from logweir.errors import SettingsError
from logweir.llm import arrays

ID_TYPE = np.dtype("<u4")
# Each cached fragment takes about 40 bytes, or twice that with spans.
MAX_REMEMBERED_FRAGMENTS = 500_000

# Number of fragments per tokenizer batch.
_PER_CALL = 500
_NO_BYTES = pa.array([], pa.binary())
# Normalization never composes two Latin, Greek or Cyrillic letters into one.
_END_OF_SIMPLE_ALPHABETS = 0x530
# The published split pattern for lowercasing word-level BPE vocabularies.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers whose output on one side of a fragment boundary does not depend on the other side.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class Tokens(NamedTuple):
    """Concatenated tokens for a batch of texts. The tokens of text ``i`` start at ``offsets[i]``.

    ``spans`` holds each token's [start, end) code point offsets into the concatenated texts.
    """

    ids: np.ndarray
    offsets: np.ndarray
    spans: np.ndarray | None = None

    def ended_by(self, end_id: int) -> "Tokens":
        """Return the tokens with ``end_id`` appended to each text."""
        ids = np.insert(self.ids, self.offsets[1:], end_id)
        return Tokens(ids, self.offsets + np.arange(len(self.offsets)))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return a vocabulary's path in ``folder`` or TOKENIZER_DIR. It must exist on every worker."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files"
        )
    return os.path.join(folder, name)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with no truncation or padding that treats special tokens as plain text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def highest_id(path: str) -> int:
    return max(load_tokenizer(path).get_vocab().values())


class Encoder:
    """Encodes one task's chunks. For unrecognized tokenizer types, each text is one fragment."""

    def __init__(self, path: str, with_spans: bool = False):
        self._tokenizer = load_tokenizer(path)
        self._may_cut = _supports_safe_boundaries(path)
        self._with_spans = with_spans
        # The single-word fast path calls the model directly, so it cannot provide text spans.
        self._spelling = _spelling(path) if self._may_cut and not with_spans else {}
        self._columns = 3 if with_spans else 1
        self._known = pa.table({"fragment": _NO_BYTES, "tokens": _NO_BYTES})

    def encode(self, texts: pa.Array) -> Tokens:
        utf8, text_offsets = arrays.bytes_and_offsets(texts)
        is_boundary = (
            _safe_boundaries(utf8) if self._may_cut else np.zeros(len(utf8) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = arrays.binary_array(utf8, boundaries).dictionary_encode()
        table, table_offsets = self._look_up(fragments.dictionary)
        indices = fragments.indices.to_numpy()
        counts = np.diff(table_offsets).take(indices)
        tokens = table.take(
            arrays.concat_ranges(table_offsets.take(indices), counts), axis=0
        )
        offsets = arrays.lengths_to_offsets(counts)[
            np.searchsorted(boundaries, text_offsets)
        ]
        if not self._with_spans:
            return Tokens(tokens[:, 0], offsets)
        fragment_starts = np.repeat(
            arrays.char_positions(utf8, boundaries[:-1]), counts
        )
        return Tokens(tokens[:, 0], offsets, tokens[:, 1:] + fragment_starts[:, None])

    def _look_up(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one row per token of the distinct fragments, and each fragment's row offset."""
        match_idx = pc.index_in(self._known["fragment"], distinct)
        hit_idx = match_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(distinct)), hit_idx)
        miss_idx, new_tokens = self._tokenize_new(distinct, miss_idx)
        token_arrays = [
            *self._known["tokens"].filter(match_idx.is_valid()).chunks,
            new_tokens,
        ]
        self._remember(
            pa.table({"fragment": distinct.take(miss_idx), "tokens": new_tokens})
        )

        _, order = arrays.sort_with_indices(np.concatenate([hit_idx, miss_idx]))
        rows, offsets = arrays.bytes_and_offsets(
            pa.concat_arrays(token_arrays).take(order)
        )
        row_bytes = ID_TYPE.itemsize * self._columns
        return rows.view(ID_TYPE).reshape(-1, self._columns), offsets // row_bytes

    def _remember(self, new_entries: pa.Table) -> None:
        """Cache new fragments. When full, keep only the older half, which has the common ones."""
        if len(self._known) > MAX_REMEMBERED_FRAGMENTS:
            self._known = self._known[: MAX_REMEMBERED_FRAGMENTS // 2]
        if self._may_cut and len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries])

    def _tokenize_new(
        self, distinct: pa.Array, indices: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Tokenize fragments at ``indices``. Return the indices and tokens, single words first."""
        is_word = self._is_one_word(distinct.take(indices))
        word_tokens = _tokenize_in_batches(
            self._tokenize_words, distinct.take(indices[is_word])
        )
        other_tokens = _tokenize_in_batches(
            self._tokenize, distinct.take(indices[~is_word])
        )
        reordered = np.concatenate([indices[is_word], indices[~is_word]])
        return reordered, pa.concat_arrays([_NO_BYTES, *word_tokens, *other_tokens])

    def _is_one_word(self, fragments: pa.Array) -> np.ndarray:
        if not self._spelling:
            return np.zeros(len(fragments), bool)
        word_regex = f"^ ?[{''.join(map(chr, self._spelling)).strip()}]+$"
        return np.asarray(
            pc.match_substring_regex(fragments.cast(pa.string()), word_regex)
        )

    def _tokenize_words(self, words: list[str]) -> pa.Array:
        translated = "\n".join(words).translate(self._spelling).split("\n")
        tokens = list(map(self._tokenizer.model.tokenize, translated))
        ids = np.array([token.id for token in chain.from_iterable(tokens)], ID_TYPE)
        return arrays.binary_array(
            ids, arrays.lengths_to_offsets(list(map(len, tokens)))
        )

    def _tokenize(self, fragments: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            fragments, is_pretokenized=True, add_special_tokens=False
        )
        rows = np.array(encoding.ids, ID_TYPE)
        if self._with_spans:
            spans = np.fromiter(chain.from_iterable(encoding.offsets), ID_TYPE).reshape(
                -1, 2
            )
            rows = np.column_stack([rows, spans]).ravel()
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(fragments) + 1))
        return arrays.binary_array(rows, offsets * self._columns)


def _tokenize_in_batches(
    tokenize: Callable[[list[str]], pa.Array], fragments: pa.Array
) -> list[pa.Array]:
    texts = fragments.cast(pa.string())
    batches = (
        texts.slice(start, _PER_CALL) for start in range(0, len(texts), _PER_CALL)
    )
    return [
        tokenize(batch.to_numpy(zero_copy_only=False).tolist()) for batch in batches
    ]


@cache
def _spelling(path: str) -> dict[int, str]:
    """Probe the tokenizer to map letters and a word's leading space to their pre-tokenized form."""
    tokenizer = load_tokenizer(path)

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letters = filter(str.isalpha, map(chr, range(_END_OF_SIMPLE_ALPHABETS)))
    probes = {ord(letter): pre_tokenize(f"a{letter}a") for letter in letters}
    char_map = {
        code: words[0][1:-1] for code, words in probes.items() if len(words) == 1
    }
    return {ord(" "): pre_tokenize(" a")[0][:-1]} | char_map


def _safe_boundaries(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of safe split positions, with one entry per byte plus one for the end.

    Splits are safe at a space before a word, after a run of ASCII letters, and around a single
    newline. No whitespace character starts with 0xC3 to 0xE0, the lead bytes of most alphabets.
    """
    prev_byte = utf8[:-2]
    curr_byte = utf8[1:-1]
    next_byte = utf8[2:]
    is_letter = _between(utf8 | 0x20, ord("a"), ord("z"))
    word_follows = _between(next_byte, 0x21, 0x7E) | _between(next_byte, 0xC3, 0xE0)
    ends_letter_run = is_letter[:-2] & ~is_letter[1:-1] & (curr_byte < 0x80)
    ends_line = (curr_byte == ord("\n")) & _between(prev_byte, 0x21, 0x7E)

    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[1:-2] = (
        ((curr_byte == ord(" ")) & word_follows) | ends_letter_run | ends_line
    )
    is_boundary[2:-1] |= ends_line & word_follows
    return is_boundary


def _between(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >= low) & (values <= high)


@cache
def _supports_safe_boundaries(path: str) -> bool:
    """Check for a byte-level or word-level BPE tokenizer, where ``_safe_boundaries`` is valid."""
    tokenizer = load_tokenizer(path)
    normalizers = _steps(tokenizer.normalizer, "normalizers")
    *splits, last = _steps(tokenizer.pre_tokenizer, "pretokenizers") or [{}]
    return (
        tokenizer.post_processor is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and last.get("type") == "ByteLevel"
        and not last["add_prefix_space"]
        and (
            splits == [_WORD_SPLIT]
            or (last["use_regex"] and not splits and not normalizers)
        )
    )


def _steps(component, steps_key: str) -> list[dict]:
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get(steps_key, [config])
