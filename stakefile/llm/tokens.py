"""Fast corpus-scale tokenization using a `tokenizers` definition file."""

from __future__ import annotations

import os
from codecs import charmap_decode
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stakefile.llm.batches import to_binary_array, to_byte_buffer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_MAX_CACHE_ENTRIES = 1_000_000
# Matches chunks the byte-level regex never splits. Newer Unicode letters use the full tokenizer.
_SINGLE_WORD_PATTERN = r"^ ?[^\PL\x{10000}-\x{10FFFF}]+$"
# Byte-level alphabet: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(256)
)

_OTHER, _LETTER, _STOP, _SPACE, _NEWLINE, _UNSURE = range(6)
# Control bytes and the UTF-8 lead bytes of all non-ASCII whitespace are ambiguous.
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[[*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = _UNSURE
_BYTE_CLASSES[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = (
    _LETTER
)
_BYTE_CLASSES[list(b".,;:!?")] = _STOP
_BYTE_CLASSES[list(b" \n")] = _SPACE, _NEWLINE


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition, shipped to executors, and the dtype of its token ids."""

    definition: str
    id_type: np.dtype

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load from a local file, defaulting to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        definition = file.read_text("utf-8")
        max_token_id = max(Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, np.dtype("<u2" if max_token_id < 1 << 16 else "<u4"))


class Encoder:
    """Encodes text to token ids without adding special tokens or parsing them from the input.

    A byte-level tokenizer pre-tokenizes with a fixed regex, and no token crosses those boundaries.
    Texts are therefore split where the regex is guaranteed to split, and each distinct chunk is
    encoded once and cached. Other tokenizers receive the full texts unchanged.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._id_type = vocabulary.id_type
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_chunks = _is_plain_byte_level(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset. Nulls are treated as empty."""
        if not self._by_chunks:
            full_texts = texts.fill_null("").to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                full_texts, add_special_tokens=False
            )
            ids = np.array(
                [token_id for encoding in encodings for token_id in encoding.ids],
                self._id_type,
            )
            return ids, np.cumsum([0, *map(len, encodings)])

        data, text_offsets = to_byte_buffer(texts)
        chunk_offsets = np.flatnonzero(_find_safe_split_points(data, text_offsets))
        ids, id_offsets = to_byte_buffer(
            self._ids_of(to_binary_array(data, chunk_offsets))
        )
        offsets = id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        return ids.view(self._id_type), offsets // self._id_type.itemsize

    def _forget(self) -> None:
        self._chunks = self._chunk_ids = pa.array([], pa.binary())

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        if len(self._chunks) > _MAX_CACHE_ENTRIES:
            self._forget()
        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = dict_encoded.dictionary
        self._chunk_ids = pa.concat_arrays(
            [self._chunk_ids, self._tokenize(self._chunks[num_cached:])]
        )
        return self._chunk_ids.take(dict_encoded.indices[num_cached:])

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        """Tokenize chunks, passing single words directly to the BPE model (about 3x faster)."""
        word_mask = pc.match_substring_regex(
            chunks.view(pa.string()), _SINGLE_WORD_PATTERN
        )
        tokenize_word = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for chunk, is_single_word in zip(
            np.asarray(chunks), np.asarray(word_mask).tolist()
        ):
            if is_single_word:
                ids += [
                    token.id
                    for token in tokenize_word(
                        charmap_decode(chunk, "strict", _BYTE_LEVEL_ALPHABET)[0]
                    )
                ]
            else:
                ids += self._tokenizer.encode(
                    chunk.decode(), add_special_tokens=False
                ).ids
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, self._id_type), np.array(offsets))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the byte-level regex is guaranteed to split."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    current_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[text_offsets] = True
    # Don't look ahead across text boundaries: trailing whitespace has no next character.
    next_is_non_space = (next_class <= _STOP) & ~split_mask[1:-1]
    line_start = (current_class == _NEWLINE) & next_is_non_space
    split_mask[:-2] |= (current_class == _SPACE) & next_is_non_space | line_start
    split_mask[1:-1] |= line_start | (current_class == _LETTER) & (next_class == _STOP)
    return split_mask
