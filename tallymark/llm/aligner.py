"""Align two tokenizations of the same bytes.

The text is split at the token boundaries of both tokenizers. Each resulting span lies within
exactly one token from each, and that token pair is a *link*. A boundary shared by both tokenizers
ends a *group*.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymark.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    row_sums,
)
from tallymark.llm.pieces import load_piece_encoder
from tallymark.llm.tokens import Ids, CachingEncoder, load_encoder

_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3


@dataclass(frozen=True)
class Alignment:
    """Token ids for a batch of texts. ``ends`` flags whether A, B or both end at each link."""

    a: np.ndarray
    a_bounds: np.ndarray
    b: np.ndarray
    b_bounds: np.ndarray
    ends: np.ndarray
    link_bounds: np.ndarray

    def n_groups(self) -> np.ndarray:
        """Return the number of groups in each text."""
        return row_sums(self.ends == _BOTH_END, self.link_bounds)


class Aligner:
    """Aligns a byte-level vocabulary A with a SentencePiece model B.

    ``twins`` maps each A id to its exact match (the B id with the same bytes), or -1 if none.
    """

    def __init__(self, a_path: str, b_path: str):
        self._encoders = load_encoder(a_path), load_piece_encoder(b_path)
        if not isinstance(self._encoders[0], CachingEncoder):
            raise ValueError(f"{a_path} is not a plain byte-level vocabulary")
        a_bytes, b_bytes = (encoder.token_bytes() for encoder in self._encoders)
        self.n_a, self.n_b = len(a_bytes), len(b_bytes)
        self._spellings = pa.array(a_bytes, pa.large_binary()), pa.array(
            b_bytes, pa.large_binary()
        )
        # A character's regular piece has a higher id than its byte fallback, so it overwrites it.
        b_ids = {token: token_id for token_id, token in enumerate(b_bytes)}
        self.twins = np.array([b_ids.get(token, -1) for token in a_bytes], np.int32)
        id_strings = [
            f"{token_id}{sep}" for token_id in range(self.n_a) for sep in ",|"
        ]
        id_strings += [
            f"{token_id}{sep}" for token_id in range(self.n_b) for sep in ",;"
        ]
        self._numerals = pa.array(id_strings, pa.large_binary())

    def align(self, texts: pa.Array) -> Alignment:
        """Align each text with a leading space, treating any that fail to round-trip as empty."""
        data, bounds = flatten_bytes(texts)
        non_empty = np.diff(bounds) > 0
        data, bounds = np.insert(
            data, bounds[:-1][non_empty], ord(" ")
        ), bounds + lengths_to_bounds(non_empty)
        encodings = [encoder.encode_bytes(data, bounds) for encoder in self._encoders]

        round_trips = non_empty
        ends = np.zeros(len(data) + 1, np.uint8)
        for end_flag, token_bytes, (ids, id_bounds) in zip(
            (_A_ENDS, _B_ENDS), self._spellings, encodings
        ):
            decoded, offsets = flatten_bytes(token_bytes.take(ids))
            matches = pc.equal(
                to_binary_array(decoded, offsets[id_bounds]),
                to_binary_array(data, bounds),
            )
            round_trips = round_trips & matches.to_numpy(zero_copy_only=False)
            if not np.array_equal(round_trips, non_empty):
                return self.align(pc.if_else(round_trips, texts, None))
            ends[offsets[1:]] |= end_flag
        link_ends = np.flatnonzero(ends != 0)
        return Alignment(
            *encodings[0],
            *encodings[1],
            ends[link_ends],
            link_ends.searchsorted(bounds, "right"),
        )

    def links(self, aligned: Alignment) -> tuple[Ids, Ids]:
        """Return the A ids of exact-match links, and ``a * n_b + b`` for all other links.

        Both are returned with per-text bounds. Nearly all exact matches are one-to-one groups.
        Matching tokens that only partly overlap are included too, to avoid counting a text twice.
        """
        a = aligned.a[lengths_to_bounds(aligned.ends & _A_ENDS)[:-1]]
        b = aligned.b[lengths_to_bounds(aligned.ends >= _B_ENDS)[:-1]]
        is_exact_match = self.twins[a] == b
        irregular = np.flatnonzero(~is_exact_match)
        pairs = a[irregular].astype(np.int64) * self.n_b + b[irregular]
        pair_bounds = np.searchsorted(irregular, aligned.link_bounds)
        return (a[is_exact_match], aligned.link_bounds - pair_bounds), (
            pairs,
            pair_bounds,
        )

    def written_groups(self, aligned: Alignment) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a_ends_group, b_ends_group = (
            aligned.ends[aligned.ends & end_flag != 0] == _BOTH_END
            for end_flag in (_A_ENDS, _B_ENDS)
        )
        sizes = [
            np.diff(np.flatnonzero(mask), prepend=-1)
            for mask in (a_ends_group, b_ends_group)
        ]
        is_b = np.repeat(
            np.tile([False, True], len(sizes[0])), np.column_stack(sizes).ravel()
        )
        string_indices = np.empty(len(is_b), np.int32)
        string_indices[~is_b] = 2 * aligned.a.astype(np.int32) + a_ends_group
        string_indices[is_b] = (
            2 * (aligned.b.astype(np.int32) + self.n_a) + b_ends_group
        )
        serialized, offsets = flatten_bytes(self._numerals.take(string_indices))
        rows = to_binary_array(serialized, offsets[aligned.a_bounds + aligned.b_bounds])
        return pc.ascii_rtrim(rows.view(pa.string()), ";")


@lru_cache(maxsize=1)
def load_aligner(a_path: str, b_path: str) -> Aligner:
    """Load the aligner for two vocabulary files, cached across tasks on the same worker."""
    return Aligner(a_path, b_path)
