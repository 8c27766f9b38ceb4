"""A byte-level BPE vocabulary from a ``tokenizers`` JSON file, applied to blocks of texts inside tasks.

Most words of a block occur many times. Texts are therefore cut into *chunks* at places where a pre-token always
ends, and each distinct chunk is pre-tokenized and merged only once. Normalising and pre-tokenizing are left to the
``tokenizers`` library, so that they agree with it on every character. Merging is done by ``merge_tree``.
"""

import json
import os
import re
from functools import cached_property
from itertools import count
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pacehouse.llm.arrays import RaggedArray
from pacehouse.llm.merge_tree import Merges

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
WORD_LEVEL_FILE = "word_bpe_49k.json"

# Latin, Greek and Cyrillic letters lie below this code point.
_ALPHABETS_END = 0x530


def _build_byte_alphabet() -> list[str]:
    """The character for each byte in a vocabulary: itself if it is visible, or else the next free one from 256."""
    spare = count(256)
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(spare))
        for byte in range(256)
    ]


_ALPHABET = _build_byte_alphabet()
_CODEPOINT_TO_BYTE = {ord(character): byte for byte, character in enumerate(_ALPHABET)}

# The last two bytes of each white space character beyond ASCII.
_SPACE_ENDINGS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]

# Punctuation that neither begins a contraction nor is usual within special tokens.
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?)"#$%&*'))


class BpeTokenizer:
    """Encodes and decodes as the ``tokenizers`` library does, without adding, truncating or padding anything.

    The pre-tokenizer must end a pre-token before a space that follows a visible character, between a letter and
    punctuation, and between a single line break and a letter. Those of the usual byte-level vocabularies do.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        decoder = (definition["decoder"] or {}).get("type")
        unusual = [
            key
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(key)
        ]
        splitting = json.dumps(definition["pre_tokenizer"])
        if (
            model["type"] != "BPE"
            or unusual
            or "ByteLevel" not in splitting
            or '"add_prefix_space": true' in splitting
        ):
            raise ValueError("Only plain byte-level BPE vocabularies are supported.")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {decoder} is not supported.")
        ids = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        self.specials = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        by_id = {number: token for token, number in (ids | self.specials).items()}
        self.size = max(by_id) + 1
        self._strings = pa.array([by_id.get(number, "") for number in range(self.size)])
        self._decodes_bytes = decoder == "ByteLevel"

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = Merges(
            np.array(
                [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
            ).reshape(-1, 3)
        )
        self._inner_ids = np.array(
            [ids[character] for character in _ALPHABET], np.int32
        )
        self._final_ids = np.array(
            [ids[character + self._word_end] for character in _ALPHABET], np.int32
        )

        without_words = definition | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        library = Tokenizer.from_str(json.dumps(without_words))
        self._normalizer = library.normalizer
        self._pre_tokenizer = library.pre_tokenizer
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # A run of letters that the library leaves whole and unchanged need not be shown to it.
        self._dropped_space = " " if self._pre_tokens(" a") == [b"a"] else ""
        letters = [
            letter
            for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
            if self._pre_tokens(word := f" {letter}a{letter}{letter}")
            == [word.lstrip(self._dropped_space).encode()]
        ]
        self._plain_word = f"^ ?[{''.join(letters)}]+$"

    @classmethod
    def load(cls, file: str, folder: str | None = None) -> Self:
        """Read a file on this machine. A relative path lies in ``folder``, or else in ``$TOKENIZER_DIR``."""
        path = (
            Path(file)
            if Path(file).is_absolute()
            else Path(folder or os.environ["TOKENIZER_DIR"], file)
        )
        return cls(json.loads(path.read_bytes()))

    def encode(self, texts: pa.Array, match_specials: bool = True) -> RaggedArray:
        """The ids of each text. Without ``match_specials`` the strings of special tokens are ordinary text."""
        chunks, uses = _distinct_chunks(texts)
        pieces, per_chunk = self._pieces(chunks, match_specials)
        return (
            self.merge(pieces).joined(per_chunk).take(uses.values).joined(uses.offsets)
        )

    def merge(self, pieces: pa.Array) -> RaggedArray:
        """The ids of each of the non-empty byte strings ``pieces``, taken as a whole pre-token."""
        special = (
            pc.index_in(pieces, pa.array(list(self.specials), pa.large_binary()))
            .fill_null(-1)
            .to_numpy()
        )
        # A special token is a single symbol from the start.
        spelled = RaggedArray.from_bytes(pc.if_else(special >= 0, b"?", pieces))
        symbols = self._inner_ids[spelled.values]
        last = spelled.offsets[1:] - 1
        symbols[last] = self._final_ids[spelled.values[last]]
        symbols[last[special >= 0]] = np.array(list(self.specials.values()), np.int32)[
            special[special >= 0]
        ]
        return self._merges.apply(RaggedArray(symbols, spelled.offsets))

    def count(self, texts: pa.Array, whole_tokens: pa.Array) -> np.ndarray:
        """The number of ids of each text. Pre-tokens among ``whole_tokens`` count as one without being merged."""
        chunks, uses = _distinct_chunks(texts)
        pieces, per_chunk = self._pieces(chunks, match_specials=True)
        others = ~pc.is_in(pieces, whole_tokens).to_numpy(zero_copy_only=False)
        counts = np.ones(len(pieces), np.int64)
        counts[others] = self.merge(pieces.filter(others)).lengths
        return RaggedArray(
            RaggedArray(counts, per_chunk).sums()[uses.values], uses.offsets
        ).sums()

    def whole_tokens(self) -> pa.Array:
        """The pre-tokens that are proven to become one token, by merging every string of the vocabulary alone.

        Being in the vocabulary is not enough: an earlier merge can cut across the two halves of a token.
        """
        words = [
            text for text in self._strings.to_pylist() if text.endswith(self._word_end)
        ]
        spelled = [
            _to_bytes(word.removesuffix(self._word_end))
            for word in words
            if word not in self.specials
        ]
        candidates = pa.array([word for word in spelled if word], pa.large_binary())
        return candidates.filter(self.merge(candidates).lengths == 1)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """The bytes that each row of ids spells. A vocabulary without a decoder lists its tokens between spaces."""
        tokens = pa.LargeListArray.from_arrays(
            ids.offsets, self._spellings.take(ids.values)
        )
        return pc.binary_join(
            tokens, pa.scalar(b"" if self._decodes_bytes else b" ", pa.large_binary())
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        if not self._decodes_bytes:
            return self._strings.cast(pa.large_binary())
        spelled = [
            text.encode() if text in self.specials else _to_bytes(text)
            for text in self._strings.to_pylist()
        ]
        return pa.array(spelled, pa.large_binary())

    def _pieces(
        self, chunks: pa.Array, match_specials: bool
    ) -> tuple[pa.Array, np.ndarray]:
        """The pre-tokens and special tokens of all chunks, and the offsets at which those of each chunk begin."""
        strings = chunks.view(pa.large_string())
        plain = pc.match_substring_regex(strings, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        words = pc.ascii_ltrim(strings.filter(plain), self._dropped_space).view(
            chunks.type
        )
        split = self._pre_tokens_and_specials if match_specials else self._pre_tokens
        others = [
            split(chunk.decode(errors="replace"))
            for chunk in chunks.filter(~plain).to_pylist()
        ]
        singles = pa.LargeListArray.from_arrays(np.arange(len(words) + 1), words)
        order = np.where(plain, np.cumsum(plain), len(words) + np.cumsum(~plain)) - 1
        lists = pa.concat_arrays([singles, pa.array(others, singles.type)]).take(order)
        return lists.flatten(), lists.offsets.to_numpy()

    def _pre_tokens_and_specials(self, text: str) -> list[bytes]:
        pieces = []
        for number, part in enumerate(self._special_pattern.split(text)):
            pieces += [part.encode()] if number % 2 else self._pre_tokens(part)
        return pieces

    def _pre_tokens(self, text: str) -> list[bytes]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            _to_bytes(piece) for piece, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]


def _to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _distinct_chunks(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """The distinct chunks of the texts, and each text as a row of indices into them."""
    content = RaggedArray.from_bytes(texts)
    data = content.values
    earlier, later = data[:-1], data[1:]
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = (later == ord(" ")) & (earlier > ord(" "))
    doubtful = np.flatnonzero(cuts[1:-1] & (earlier > 127))
    cuts[doubtful + 1] = ~np.isin(
        (data[doubtful - 1].astype(np.int32) << 8) | data[doubtful], _SPACE_ENDINGS
    )
    marks = np.flatnonzero(_IS_PUNCTUATION.take(data[2:])) + 2
    # All characters that begin with this byte are letters, but for the signs of multiplication and division.
    accented = (data[marks - 2] == 0xC3) & ((data[marks - 1] | 0x20) != "÷".encode()[1])
    cuts[marks] = _is_ascii_letter(data[marks - 1]) | accented
    breaks = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    cuts[breaks + 1] |= (data[breaks - 1] - ord("!") < 94) & _is_ascii_letter(
        data[breaks + 1]
    )
    cuts[content.offsets] = True
    starts = np.flatnonzero(cuts)
    coded = RaggedArray(data, starts).to_bytes().dictionary_encode()
    return coded.dictionary, RaggedArray(
        coded.indices.to_numpy(), np.searchsorted(starts, content.offsets)
    )


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - ord("a") < 26
