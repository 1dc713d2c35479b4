"""A bit-packed file format that stores token ids at the minimum bit width for the vocabulary.

All numbers are little-endian. A file contains, in order:

- *blocks* of contiguously bit-packed ids, each padded to a 64-bit word boundary;
- the *block table*: each block's byte offset and first token index, plus an end sentinel;
- the *document table*: each document's id and first token index;
- a *footer* with the sizes of both tables, the bit width and the format's magic bytes.

Reading a token range or a document only requires unpacking the blocks that it overlaps.
"""

import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from logweir.llm.tokenizing import ID_TYPE, Tokens

BLOCK_TOKENS = 1 << 16

_FORMAT_NAME = b"LWTOKEN1"
_FOOTER = struct.Struct("<qqq8s")
_BLOCK_ENTRY = np.dtype([("byte_offset", "<i8"), ("first_token", "<i8")])
_DOCUMENT_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("lacks_id", "?"), ("first_token", "<i8")]
)
_WORD = np.dtype("<u8")
_WORD_BITS = 64


def min_bit_width(max_id: int) -> int:
    """Return the minimum number of bits needed to represent ids up to ``max_id``."""
    return max(1, max_id.bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"id {ids.max()} does not fit into {width} bits")
    lane_count, word_count = _packing_period(width)
    lanes = (
        np.pad(ids, (0, -len(ids) % lane_count)).astype(_WORD).reshape(-1, lane_count)
    )
    words = np.zeros((len(lanes), word_count), _WORD)
    for lane, word, shift in _bit_positions(width):
        words[:, word] |= lanes[:, lane] << shift
        if shift + width > _WORD_BITS:
            words[:, word + 1] |= lanes[:, lane] >> (_WORD_BITS - shift)
    return words.ravel()[: math.ceil(len(ids) * width / _WORD_BITS)].tobytes()


def unpack(packed: bytes, width: int, count: int) -> np.ndarray:
    lane_count, word_count = _packing_period(width)
    words = np.frombuffer(packed, _WORD)
    words = np.pad(words, (0, -len(words) % word_count)).reshape(-1, word_count)
    lanes = np.empty((len(words), lane_count), ID_TYPE)
    for lane, word, shift in _bit_positions(width):
        bits = words[:, word] >> shift
        if shift + width > _WORD_BITS:
            bits |= words[:, word + 1] << (_WORD_BITS - shift)
        lanes[:, lane] = bits & ((1 << width) - 1)
    return lanes.ravel()[:count]


def _packing_period(width: int) -> tuple[int, int]:
    """Return the number of ids and words after which the bit layout repeats."""
    bits = math.lcm(width, _WORD_BITS)
    return bits // width, bits // _WORD_BITS


def _bit_positions(width: int) -> Iterator[tuple[int, int, int]]:
    """Yield the lane, word index and bit offset of each id in a packing period."""
    for lane in range(_packing_period(width)[0]):
        yield lane, *divmod(lane * width, _WORD_BITS)


class TokenFileWriter:
    """Appends documents to a stream. Only the two index tables are buffered until ``finish``."""

    def __init__(
        self, stream: pa.NativeFile, width: int, block_tokens: int = BLOCK_TOKENS
    ):
        self._stream = stream
        self._width = width
        self._block_tokens = block_tokens
        self._blocks = [(0, 0)]
        self._documents = [np.zeros(0, _DOCUMENT_ENTRY)]

    @property
    def token_count(self) -> int:
        return self._blocks[-1][1]

    def append(self, doc_ids: pa.Array, tokens: Tokens) -> None:
        entries = np.zeros(len(doc_ids), _DOCUMENT_ENTRY)
        entries["doc_id"] = doc_ids.fill_null(0)
        entries["lacks_id"] = doc_ids.is_null()
        entries["first_token"] = self.token_count + tokens.offsets[:-1]
        self._documents.append(entries)
        for start in range(0, len(tokens.ids), self._block_tokens):
            block = tokens.ids[start : start + self._block_tokens]
            self._stream.write(pack(block, self._width))
            self._blocks.append((self._stream.tell(), self.token_count + len(block)))

    def finish(self) -> pa.Array:
        """Write the tables and the footer, and return the ids of the file's documents."""
        documents = np.concatenate(self._documents)
        self._stream.write(
            np.array(self._blocks, _BLOCK_ENTRY).tobytes() + documents.tobytes()
        )
        sizes = len(self._blocks), len(documents)
        self._stream.write(_FOOTER.pack(*sizes, self._width, _FORMAT_NAME))
        return _doc_ids(documents)


class TokenFile:
    """Random-access token file reader. Document ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, source: pa.NativeFile):
        footer_offset = source.size() - _FOOTER.size
        footer = (
            source.read_at(_FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_FORMAT_NAME):
            raise ValueError("this is not a token file, or it was cut short")
        block_count, document_count, self.width, _ = _FOOTER.unpack(footer)
        block_table_size = block_count * _BLOCK_ENTRY.itemsize
        tables_size = block_table_size + document_count * _DOCUMENT_ENTRY.itemsize
        tables = source.read_at(tables_size, footer_offset - tables_size)
        documents = np.frombuffer(tables[block_table_size:], _DOCUMENT_ENTRY)

        self._source = source
        self._blocks = np.frombuffer(tables[:block_table_size], _BLOCK_ENTRY)
        self.doc_ids = _doc_ids(documents)
        self.offsets = np.append(
            documents["first_token"], self._blocks["first_token"][-1]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(
                f"the file has {self.offsets[-1]} ids, so not {start} to {stop}"
            )
        if start == stop:
            return np.zeros(0, ID_TYPE)
        block_starts = self._blocks["first_token"]
        first_block = np.searchsorted(block_starts, start, "right") - 1
        block_indices = range(first_block, np.searchsorted(block_starts, stop))
        ids = np.concatenate([self._block(index) for index in block_indices])
        return ids[start - block_starts[first_block] : stop - block_starts[first_block]]

    def _block(self, index: int) -> np.ndarray:
        (start_byte, start_token), (end_byte, end_token) = self._blocks[
            index : index + 2
        ].tolist()
        packed = self._source.read_at(end_byte - start_byte, start_byte)
        return unpack(packed, self.width, end_token - start_token)


def _doc_ids(documents: np.ndarray) -> pa.Array:
    return pa.array(documents["doc_id"].copy(), mask=documents["lacks_id"].copy())
