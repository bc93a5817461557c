"""Batch tokenization using a vocabulary file from the ``tokenizers`` library.

Special token strings are encoded as plain text, so a document cannot inject an end token.
"""

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallymark.llm.arrays import (
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
    row_sums,
)
from tallymark.llm.words import hash_strings, byte_membership_mask

Ids = tuple[np.ndarray, np.ndarray]
Tokenize = Callable[[np.ndarray], Ids]

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Hash slots and token id capacity of the chunk cache, which takes about 70 MB per worker.
_MEMO_SLOTS = 2**22
_MEMO_IDS = 2**23
_CHUNKS_PER_CALL = 128

_VISIBLE = bytes(range(0x21, 0x7F))
# UTF-8 lead bytes of all Unicode whitespace characters. Some other characters match too.
_MAYBE_SPACE = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
# A byte-level vocabulary maps space and non-printable Latin-1 bytes to code points from 256 up.
_UNSHOWN = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_STAND_INS = dict(enumerate(_UNSHOWN, start=256))


def resolve_vocabulary_path(
    path: str | None = None, default: str = DEFAULT_VOCABULARY
) -> str:
    """Return ``path``, or else ``default`` in ``TOKENIZER_DIR``. Every executor needs the file."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a tokenizer file or set TOKENIZER_DIR to the folder that holds one"
        )
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default)


class Encoder:
    """Encoder that passes whole texts to the tokenizer, without caching."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self.id_type = np.min_scalar_type(self.n_ids - 1)

    def encode(self, texts: pa.Array, end_id: int) -> Ids:
        """Return the token ids, with ``end_id`` appended to each text, and per-text bounds."""
        if not 0 <= end_id < self.n_ids:
            raise ValueError(f"the end id {end_id} is not in the vocabulary")
        ids, bounds = self.encode_bytes(*flatten_bytes(texts))
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def prefix_length(self, text: str, n_tokens: int) -> int:
        """Return the number of whole characters covered by the first ``n_tokens`` tokens.

        The prefix is shortened further if it exceeds ``n_tokens`` when encoded on its own.
        """
        while (
            len(encoding := self._tokenizer.encode(text, add_special_tokens=False))
            > n_tokens
        ):
            text = text[: min(encoding.offsets[n_tokens][0], len(text) - 1)]
        return len(text)

    def encode_bytes(self, data: np.ndarray, bounds: np.ndarray) -> Ids:
        """Encode concatenated UTF-8 texts and return the token ids and per-text bounds."""
        raw, offsets = data.tobytes(), bounds.tolist()
        texts = [raw[start:end].decode() for start, end in zip(offsets, offsets[1:])]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), self.id_type), lengths_to_bounds(
            list(map(len, ids))
        )


class ChunkCache:
    """Fixed-size cache of the token ids of text chunks, keyed by 64-bit hash."""

    def __init__(self, id_type: np.dtype):
        self._id_type = id_type
        self._forget(_MEMO_IDS)

    def _forget(self, capacity: int) -> None:
        self._hashes = np.zeros(_MEMO_SLOTS, np.uint64)
        self._entries = np.zeros(_MEMO_SLOTS, np.int32)
        self._ids = np.empty(capacity, self._id_type)
        self._bounds = np.zeros(capacity + 1, np.int32)
        self._n_entries = 0

    def encode(
        self,
        raw: bytes,
        bounds: np.ndarray,
        chunk_bounds: np.ndarray,
        tokenize: Tokenize,
    ) -> Ids:
        """Encode the texts delimited by ``bounds``, split into chunks at ``chunk_bounds``.

        ``tokenize`` receives the indices of the uncached chunks and returns their token ids.
        """
        if int(self._bounds[self._n_entries]) + len(raw) > len(self._ids):
            self._forget(max(_MEMO_IDS, len(raw)))
        hashes = hash_strings(raw, chunk_bounds[:-1], np.diff(chunk_bounds))
        slots = (hashes & (_MEMO_SLOTS - 1)).view(np.int64)
        entries = self._entries[slots]

        misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_chunks = misses[first_indices]
        entries[misses] = self._remember(*tokenize(new_chunks))[inverse]
        self._hashes[slots[new_chunks]], self._entries[slots[new_chunks]] = (
            hashes[new_chunks],
            entries[new_chunks],
        )

        starts = self._bounds[entries]
        counts = self._bounds[entries + 1] - starts
        tokens_per_text = row_sums(counts, np.searchsorted(chunk_bounds[:-1], bounds))
        return self._ids[concat_ranges(starts, counts)], lengths_to_bounds(
            tokens_per_text
        )

    def _remember(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        entries = self._n_entries + np.arange(len(bounds) - 1)
        offset = self._bounds[self._n_entries]
        self._ids[offset : offset + len(ids)] = ids
        self._bounds[entries + 1] = offset + bounds[1:]
        self._n_entries += len(entries)
        return entries


class CachingEncoder(Encoder):
    """Byte-level BPE encoder that caches tokenized words and matches :class:`Encoder`'s output.

    Byte-level BPE pre-tokenizes text with a regex and never merges across the splits, so texts are
    chunked at positions where that regex is guaranteed to split.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._token_sizes = np.array(list(map(len, self.token_bytes())))
        self._memo = ChunkCache(self.id_type)

    def token_bytes(self) -> list[bytes]:
        """Return the raw bytes of each token, indexed by id."""
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self.n_ids)
        )
        return [
            token.translate(_STAND_INS).encode("latin-1", "replace") for token in tokens
        ]

    def prefix_length(self, text: str, n_tokens: int) -> int:
        # Truncate by token sizes; the tokenizer's offsets take far more memory than the ids.
        while (
            len(ids := self.encode_bytes(*flatten_bytes(pa.array([text])))[0])
            > n_tokens
        ):
            n_bytes = self._token_sizes[ids[:n_tokens]].sum()
            text = text.encode()[:n_bytes].decode(errors="ignore")
        return len(text)

    def encode_bytes(self, data: np.ndarray, bounds: np.ndarray) -> Ids:
        raw = data.tobytes()
        chunk_bounds, is_word_start = _split_chunks(raw, bounds)

        def tokenize(chunks: np.ndarray) -> Ids:
            # A chunk that starts a word never merges with preceding text, so many can share a call.
            lengths = chunk_bounds[chunks + 1] - chunk_bounds[chunks]
            joined = data[concat_ranges(chunk_bounds[chunks], lengths)]
            offsets = lengths_to_bounds(lengths)
            is_batch_start = ~is_word_start[chunks] | (
                np.arange(len(chunks)) % _CHUNKS_PER_CALL == 0
            )
            ids, _ = Encoder.encode_bytes(
                self, joined, offsets[np.append(is_batch_start, True)]
            )
            return ids, np.searchsorted(
                lengths_to_bounds(self._token_sizes[ids]), offsets
            )

        return self._memo.encode(raw, bounds, chunk_bounds, tokenize)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Load the encoder for a vocabulary file, caching it for later tasks on the same worker."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        CachingEncoder(tokenizer)
        if _is_plain_byte_level(tokenizer)
        else Encoder(tokenizer)
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config["added_tokens"])
    )


def _split_chunks(raw: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk bounds and a mask of the chunks that start with a word's leading space."""
    data = np.frombuffer(raw, np.uint8)
    is_word_start = np.zeros(len(raw) + 1, bool)
    is_word_start[:-2] = (data[:-1] == ord(" ")) & ~byte_membership_mask(
        raw, _MAYBE_SPACE
    )[1:]
    is_boundary = is_word_start.copy()
    is_boundary[1:-1] |= byte_membership_mask(raw, _VISIBLE)[:-1] & (
        data[1:] == ord("\n")
    )
    is_boundary[1:-1] |= (
        byte_membership_mask(raw, string.ascii_letters.encode())[:-1]
        & byte_membership_mask(raw, b",.")[1:]
    )
    is_boundary[bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    return chunk_bounds, is_word_start[chunk_bounds[:-1]]
