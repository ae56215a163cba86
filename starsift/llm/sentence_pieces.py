"""Encode text to SentencePiece ids and decode ids back to text."""

import re
import struct
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starsift.llm.batches import annotate, build_list_array, sizes_to_offsets
from starsift.llm.piece_lattice import PieceLattice
from starsift.llm.tokens import CachingWordEncoder
from starsift.models.sharing import ScopedBroadcast

SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "

# Field numbers and supported model types from the SentencePiece model's protobuf schema.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BYTE_PAIR = 1, 2
_ROWS_PER_DECODE = 512


class SentencePieceCodec:
    """Encoder and decoder for a unigram or BPE model.

    The serialized model is held in memory, so executors do not need the file. The ``sentencepiece``
    package loads the vocabulary and applies the model's text normalization; segmentation and
    detokenization are implemented here. User-defined symbols get no precedence over other pieces.
    """

    def __init__(self, path: str | Path):
        self._model = Path(path).read_bytes()
        trainer_spec = b"".join(
            value
            for field, value in _parse_protobuf_fields(self._model)
            if field == _TRAINER_SPEC
        )
        self._type = dict(_parse_protobuf_fields(trainer_spec)).get(
            _MODEL_TYPE, _UNIGRAM
        )
        if self._type not in (_UNIGRAM, _BYTE_PAIR):
            raise ValueError(f"{path} is neither a unigram nor a byte-pair model")

    def encode(
        self,
        docs: DataFrame,
        text: str = "text",
        keep: Sequence[str] | None = None,
        verify: bool = False,
    ) -> DataFrame:
        """Return the ``keep`` columns (default: all), adding or replacing ``piece_ids``.

        Null or empty text yields no ids. An out-of-vocabulary character is encoded as its UTF-8
        bytes, or as the unknown piece if the model has no byte fallback. Control piece names are
        treated as ordinary text. With ``verify``, a ``round_trip`` column indicates whether the ids
        decode to exactly the input text.
        """
        broadcast = ScopedBroadcast(docs.sparkSession, self)

        def encode_batch(texts: pa.Array) -> tuple:
            ids = broadcast.value._encode(texts)
            return (
                (ids, pc.equal(broadcast.value._decode(ids), texts))
                if verify
                else (ids,)
            )

        schema = "piece_ids array<int>" + (", round_trip boolean" if verify else "")
        return annotate(docs, text, encode_batch, schema, keep)

    def decode(self, spark: SparkSession, piece_ids: Column | str) -> Column:
        """Decode a column of id arrays to normalized text; a null array yields an empty string.

        Control pieces are dropped, null or out-of-range ids decode as unknown, and invalid UTF-8
        bytes become U+FFFD. The format cannot distinguish U+2581 from a space.
        """
        broadcast = ScopedBroadcast(spark, self)

        @F.arrow_udf("string")
        def decoded(id_lists: pa.Array) -> pa.Array:
            starts = range(0, len(id_lists), _ROWS_PER_DECODE)
            texts = [
                broadcast.value._decode(id_lists.slice(start, _ROWS_PER_DECODE))
                for start in starts
            ]
            return pa.chunked_array(texts, pa.string()).combine_chunks()

        return decoded(piece_ids)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _byte_ids(self) -> dict[int, int]:
        model = self._processor
        ids = filter(model.is_byte, range(len(model)))
        return {
            int(model.id_to_piece(piece_id)[1:-1], 16): piece_id for piece_id in ids
        }

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        model = self._processor
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = list(range(len(model)))
        is_regular = ~np.any([check(ids) for check in special_checks], axis=0)
        return {model.id_to_piece(i): i for i in np.flatnonzero(is_regular).tolist()}

    @cached_property
    def _encoder(self) -> CachingWordEncoder:
        scores = {
            piece: self._processor.get_score(i) for piece, i in self._piece_ids.items()
        }
        lattice = PieceLattice(scores, by_merges=self._type == _BYTE_PAIR)
        packed_ids = {
            piece: struct.pack("<I", i) for piece, i in self._piece_ids.items()
        }

        def encode_unknown(char: str) -> bytes:
            byte_ids = map(self._byte_ids.get, char.encode())
            ids = list(byte_ids) if self._byte_ids else [self._processor.unk_id()]
            return struct.pack(f"<{len(ids)}I", *ids)

        def encode_words(words: list[str]) -> Iterator[bytes]:
            for word in words:
                pieces = lattice.cut(word)
                yield b"".join(
                    [packed_ids.get(piece) or encode_unknown(piece) for piece in pieces]
                )

        # A character boundary is safe to split at if no piece contains the byte pair spanning it.
        can_split = np.zeros((256, 256), bool)
        can_split[:, np.arange(256) & 0xC0 != 0x80] = True
        vocab_bytes = np.frombuffer(b"\xff".join(map(str.encode, scores)), np.uint8)
        can_split[vocab_bytes[:-1], vocab_bytes[1:]] = False
        return CachingWordEncoder(
            lambda data: can_split[np.roll(data, 1), data], encode_words
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            map(self._processor.normalize, texts.to_pylist()), pa.large_string()
        )
        ids, offsets = self._encoder(normalized)
        # Collapse consecutive unknown ids within a text into one.
        is_unknown = ids == self._processor.unk_id()
        keep_mask = np.append(~(is_unknown & np.roll(is_unknown, 1)), True)
        keep_mask[offsets] = True
        return build_list_array(
            sizes_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]].view(np.int32)
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        model = self._processor
        unknown = UNKNOWN_SURFACE.encode()
        surfaces = [b"" if model.is_control(i) else unknown for i in range(len(model))]
        for piece, i in self._piece_ids.items():
            surfaces[i] = piece.encode()
        for byte, i in self._byte_ids.items():
            surfaces[i] = bytes([byte])
        return pa.array(surfaces, pa.binary())

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0))
        joined = pc.binary_join(
            build_list_array(offsets, self._surfaces.take(ids)), b""
        )
        dummy_prefix = re.match(f"{SPACE_MARKER}?", self._processor.normalize("a"))[0]
        texts = (
            text.decode(errors="replace").removeprefix(dummy_prefix)
            for text in joined.to_pylist()
        )
        return pa.array(
            [text.replace(SPACE_MARKER, " ") for text in texts], pa.string()
        )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
