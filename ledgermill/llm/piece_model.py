"""Load SentencePiece models as plain data, encode single-chunk texts and decode token ids."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ledgermill.llm.arrays import (
    slice_by_weight,
    build_binary_array,
    lengths_to_offsets,
    flat_bytes,
    flatten_lists,
    build_list_array,
    slice_by_text_bytes,
)
from ledgermill.llm.fragments import (
    FragmentCache,
    read_tokenizer,
    iter_fragment_batches,
)

SPACE_MARK = "▁"

_BATCH_BYTES = 4 << 20
_BYTES_PER_CALL = 1 << 18
_ID_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model data needed for encoding and decoding.

    ``ids`` and ``scores`` cover pieces of type ``NORMAL``. ``surfaces`` holds the decoded bytes for
    each id. ``splits_words`` is true if every word starts with a space marker and no piece spans
    two words.
    """

    file: bytes
    is_bpe: bool
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    surfaces: list[bytes]
    opens_word: list[bool]
    splits_words: bool


def load_piece_model(name: str, directory: str | None = None) -> PieceModel:
    """Load a BPE or unigram ``.model`` file. User-defined pieces are not supported."""
    model_bytes = read_tokenizer(name, directory)
    proto = ModelProto.FromString(model_bytes)
    piece_types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or trainer.treat_whitespace_as_suffix
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in proto.pieces
        )
    ):
        raise ValueError(f"{name} is not a plain BPE or unigram model.")

    def get_surface(piece: ModelProto.SentencePiece) -> bytes:
        if piece.type == piece_types.BYTE:
            return bytes.fromhex(piece.piece[3:-1])
        special_surfaces = {
            piece_types.CONTROL: "",
            piece_types.UNKNOWN: trainer.unk_surface,
        }
        return special_surfaces.get(
            piece.type, piece.piece.replace(SPACE_MARK, " ")
        ).encode()

    piece_to_id = {piece.piece: token_id for token_id, piece in enumerate(proto.pieces)}
    scores = {
        piece.piece: piece.score
        for piece in proto.pieces
        if piece.type == piece_types.NORMAL
    }
    strips_leading_space = (
        normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
    )
    return PieceModel(
        file=model_bytes,
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        ids={piece: piece_to_id[piece] for piece in scores},
        scores=scores,
        byte_ids=[
            piece_to_id[f"<0x{byte:02X}>"]
            for byte in range(256 * trainer.byte_fallback)
        ],
        unknown_id=[piece.type for piece in proto.pieces].index(piece_types.UNKNOWN),
        surfaces=[get_surface(piece) for piece in proto.pieces],
        opens_word=[
            strips_leading_space and piece.piece.startswith(SPACE_MARK)
            for piece in proto.pieces
        ],
        splits_words=normalizer.add_dummy_prefix
        and not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores),
    )


class WordEncoder:
    """Encodes texts word by word, caching the token ids of each distinct word."""

    def __init__(self, model: PieceModel) -> None:
        self._processor = SentencePieceProcessor(model_proto=model.file)
        self._splits_words = model.splits_words
        self._cache = FragmentCache(self._encode)

    def _encode(self, fragments: pa.Array, is_text_start: bool) -> pa.Array:
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for batch_slice in slice_by_text_bytes(fragments, _BYTES_PER_CALL):
            words = (
                word if is_text_start else word[1:]
                for word in fragments[batch_slice].to_pylist()
            )
            texts = [word.decode(errors="replace") for word in words]
            encoded.append(
                pa.array(self._processor.encode(texts, num_threads=1), encoded[0].type)
            )
        return pa.concat_arrays(encoded)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text."""
        ids = [np.empty(0, np.int32)]
        counts = np.zeros(len(texts), np.int64)
        for batch in iter_fragment_batches(texts, _BATCH_BYTES, self._splits_words):
            values, offsets = flatten_lists(self._cache.values(batch))
            np.add.at(counts, batch.text, np.diff(offsets))
            ids.append(values)
        return build_list_array(np.concatenate(ids), lengths_to_offsets(counts))


class Decoder:
    """Decodes token ids to bytes. Null and out-of-vocabulary ids decode as the unknown piece."""

    def __init__(self, model: PieceModel) -> None:
        pairs = zip(model.surfaces, model.opens_word, strict=True)
        leading_surfaces = [
            surface[1:] if is_word_start else surface
            for surface, is_word_start in pairs
        ]
        self._surfaces = pa.array(model.surfaces + leading_surfaces, pa.binary())
        self._is_visible = np.array([bool(surface) for surface in model.surfaces])
        self._unknown_id = model.unknown_id

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the decoded bytes for each list of token ids."""
        batch_slices = slice_by_weight(
            id_lists.value_lengths().fill_null(0).to_numpy(), _ID_BATCH_SIZE
        )
        return pa.concat_arrays(
            [self._decode(id_lists[batch_slice]) for batch_slice in batch_slices]
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._is_visible)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        visible_indices = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        data, byte_offsets = flat_bytes(self._surfaces.take(ids))
        return build_binary_array(data, byte_offsets[offsets])
