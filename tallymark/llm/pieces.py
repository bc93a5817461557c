"""Batch tokenization with a SentencePiece model that prepends a space to each text."""

from functools import lru_cache
from itertools import chain

import numpy as np
from sentencepiece import SentencePieceProcessor

from tallymark.llm.arrays import lengths_to_bounds
from tallymark.llm.tokens import ChunkCache, Ids

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol that SentencePiece uses for a space.
_SPACE_MARK = "\u2581"


class PieceEncoder:
    """SentencePiece encoder that caches ids per word, provided no piece spans a word boundary."""

    def __init__(self, model: SentencePieceProcessor):
        self._model = model
        self.n_ids = model.vocab_size()
        self._id_type = np.min_scalar_type(self.n_ids - 1)
        self._memo = ChunkCache(self._id_type)
        self._words_stand_alone = not any(
            b" " in token.lstrip(b" ") for token in self.token_bytes()
        )

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token id. Unknown and control pieces map to empty bytes."""

        def id_to_bytes(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            if self._model.is_byte(token_id):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            if self._model.is_unknown(token_id) or self._model.is_control(token_id):
                return b""
            return piece.replace(_SPACE_MARK, " ").encode()

        return list(map(id_to_bytes, range(self.n_ids)))

    def encode_bytes(self, data: np.ndarray, bounds: np.ndarray) -> Ids:
        """Encode concatenated UTF-8 texts, each already prefixed with the model's leading space."""
        raw, is_space = data.tobytes(), data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_stand_alone:
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
            # Keep a trailing space with its word, since the model adds no space to an empty text.
            is_boundary[bounds - 1] = False
        is_boundary[bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)

        def tokenize(chunk_indices: np.ndarray) -> Ids:
            spans = zip(
                chunk_bounds[chunk_indices].tolist(),
                chunk_bounds[chunk_indices + 1].tolist(),
            )
            texts = [raw[start + 1 : end].decode() for start, end in spans]
            ids = self._model.encode(texts, num_threads=1) if texts else []
            flat_ids = np.fromiter(chain.from_iterable(ids), self._id_type)
            return flat_ids, lengths_to_bounds(list(map(len, ids)))

        return self._memo.encode(raw, bounds, chunk_bounds, tokenize)


@lru_cache(maxsize=1)
def load_piece_encoder(path: str) -> PieceEncoder:
    """Load the encoder for a model file, cached for later tasks on the same worker."""
    return PieceEncoder(SentencePieceProcessor(model_file=path))
