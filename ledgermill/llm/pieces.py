"""SentencePiece encoding and decoding, with very large documents distributed across tasks.

Long texts are split into chunks at fixed offsets. A transfer matrix is computed for each chunk, a
max-plus scan over a text's matrices determines the state at every boundary, and each chunk is then
backtraced independently. See ``piece_lattice`` for the algorithm. A single-chunk text has one state
at each end, so it skips the scan and is encoded without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
)
from sentencepiece import SentencePieceProcessor

from ledgermill.llm.arrays import flat_bytes, build_list_array, slice_by_text_bytes
from ledgermill.llm.frames import (
    ROW_KEY,
    concat_binary,
    row_key,
    to_utf8_bytes,
    with_struct_fields,
    with_lookup_columns,
)
from ledgermill.llm.piece_lattice import Chunk, Lattice, find_best_states
from ledgermill.llm.piece_model import Decoder, PieceModel, WordEncoder
from ledgermill.operators.keys import deduplicate_by_key

_CHUNK_KEY = (*ROW_KEY, "number")
# Non-nullable keys avoid null filters, so both consumers of the chunks can reuse one shuffle.
_CHUNK_KEY_SCHEMA = (
    "row_high bigint not null, row_low int not null, number bigint not null"
)
_BATCH_BYTES = 4 << 20


def encode_pieces(
    docs: DataFrame, model: PieceModel, chunk_size: int = 16384
) -> DataFrame:
    """Tokenize ``text`` into ``ids``, with a ``round_trip`` flag for whether they decode to it.

    The ids match the SentencePiece library's output, without BOS or EOS tokens. Texts longer than
    ``chunk_size`` bytes are scanned in chunks of that many characters, once per distinct text.
    The chunk size does not affect the result, except that a unigram model may break ties between
    equally scored encodings differently.

    Every row gets ids, including duplicates. Null and empty texts produce no tokens, and invalid
    UTF-8 bytes are treated as replacement characters.
    """

    @arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(model)
        decoder = Decoder(model)
        for texts in _split_batches(batches):
            ids = encoder.encode(texts)
            round_trip = pc.equal(decoder.decode(ids), texts)
            yield pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    is_long = octet_length(to_utf8_bytes("text")) > chunk_size
    short_docs = docs.filter(~is_long)
    long_docs = docs.filter(is_long)
    chunks = _split_into_chunks(
        long_docs.select(*row_key("text"), to_utf8_bytes("text").alias("text")),
        model,
        chunk_size,
    )
    encoded_chunks = _backtrace_chunks(
        chunks.join(
            _states(_compute_transfer_matrices(chunks, model)), list(_CHUNK_KEY)
        ),
        model,
    )
    long_docs = with_lookup_columns(
        long_docs, row_key("text"), _assemble_ids(encoded_chunks, model), ROW_KEY
    )
    # A long text has no chunks if it is empty after normalization.
    long_docs = long_docs.withColumn("ids", coalesce("ids", array())).fillna(
        False, "round_trip"
    )
    return with_struct_fields(
        short_docs, encode.asNondeterministic()(to_utf8_bytes("text"))
    ).union(long_docs)


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null and empty lists decode to an empty string.

    The result matches the original text, apart from the model's normalization. The space marker
    U+2581 always decodes to a space. Out-of-vocabulary ids decode as the unknown piece.
    """

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(model).decode, batches)

    decoded = decode(col("ids").cast("array<int>")).cast("string")
    return df.withColumn("decoded", make_valid_utf8(decoded))


def _split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        texts[batch_slice]
        for texts in batches
        for batch_slice in slice_by_text_bytes(texts, _BATCH_BYTES)
    )


def _get_id_dtype(model: PieceModel) -> np.dtype:
    """Return the narrowest dtype that fits the token ids, used to pack them for the shuffle."""
    return np.min_scalar_type(len(model.surfaces))


def _split_into_chunks(
    texts: DataFrame, model: PieceModel, chunk_size: int
) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model)
        processor = SentencePieceProcessor(model_proto=model.file)
        for batch in batches:
            for row_index, text in enumerate(batch["text"]):
                normalized = processor.normalize(text.as_py().decode(errors="replace"))
                if chunks := lattice.chunks(normalized, chunk_size):
                    keys = batch.select(ROW_KEY).take([row_index] * len(chunks)).columns
                    fields = map(list, zip(*chunks, strict=True))
                    columns = [*keys, np.arange(len(chunks)), *fields]
                    yield pa.record_batch(columns, [*_CHUNK_KEY, *Chunk._fields])

    schema = f"{_CHUNK_KEY_SCHEMA}, text string, start bigint, stop bigint"
    # The deduplication shuffle also distributes each text's chunks across all tasks.
    return deduplicate_by_key(texts.mapInArrow(split_texts, schema), _CHUNK_KEY)


def _iter_chunks(batch: pa.RecordBatch) -> Iterator[Chunk]:
    for fields in zip(*batch.select(Chunk._fields).columns, strict=True):
        yield Chunk(*(field.as_py() for field in fields))


def _compute_transfer_matrices(chunks: DataFrame, model: PieceModel) -> DataFrame:
    def compute_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model)
        for batch in batches:
            matrices = [
                lattice.transfer(chunk).tolist() for chunk in _iter_chunks(batch)
            ]
            yield batch.select(_CHUNK_KEY).append_column("matrix", pa.array(matrices))

    return chunks.mapInArrow(
        compute_matrices, f"{_CHUNK_KEY_SCHEMA}, matrix array<array<double>>"
    )


def _states(chunks: DataFrame) -> DataFrame:
    """Find each chunk's ``entry`` and ``exit`` state, shuffling only the small matrices."""

    def scan(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        states = find_best_states(
            [np.array(matrix.as_py()) for matrix in rows["matrix"]]
        )
        chunk_keys = rows.select(_CHUNK_KEY)
        return chunk_keys.append_column("entry", [states[:-1]]).append_column(
            "exit", [states[1:]]
        )

    matrices_by_text = chunks.select(*_CHUNK_KEY, "matrix").groupBy(*ROW_KEY)
    return matrices_by_text.applyInArrow(
        scan, f"{_CHUNK_KEY_SCHEMA}, entry bigint, exit bigint"
    )


def _backtrace_chunks(chunks: DataFrame, model: PieceModel) -> DataFrame:
    def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model)
        encoder = WordEncoder(model)
        for batch in batches:
            for batch_slice in slice_by_text_bytes(batch["text"], _BATCH_BYTES):
                rows = batch[batch_slice]
                boundary_states = rows["entry"].to_pylist(), rows["exit"].to_pylist()
                prefix_ids, words, suffix_ids = zip(
                    *map(lattice.backtrace, _iter_chunks(rows), *boundary_states),
                    strict=True,
                )
                middle_ids = (
                    ids.values.to_numpy() for ids in encoder.encode(pa.array(words))
                )
                ids = map(
                    np.concatenate, zip(prefix_ids, middle_ids, suffix_ids, strict=True)
                )
                packed = pa.array(
                    [
                        chunk_ids.astype(_get_id_dtype(model)).tobytes()
                        for chunk_ids in ids
                    ]
                )
                yield rows.select(_CHUNK_KEY).append_column("packed", packed)

    return chunks.mapInArrow(backtrace, f"{_CHUNK_KEY_SCHEMA}, packed binary")


def _assemble_ids(encoded_chunks: DataFrame, model: PieceModel) -> DataFrame:
    """Concatenate each text's token ids and check the round trip by comparing row keys."""

    @arrow_udf("struct<ids: array<int>, decoded: binary>")
    def unpack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        id_dtype = _get_id_dtype(model)
        for data, offsets in map(flat_bytes, _split_batches(batches)):
            ids = build_list_array(
                data.view(id_dtype).astype(np.int32), offsets // id_dtype.itemsize
            )
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

    sorted_chunks = sort_array(collect_list(struct("number", "packed")))["packed"]
    texts = encoded_chunks.groupBy(*ROW_KEY).agg(
        concat_binary(sorted_chunks).alias("packed")
    )
    texts = with_struct_fields(texts, unpack.asNondeterministic()("packed"))
    round_trip = struct(*row_key("decoded")) == struct(*ROW_KEY)
    return texts.select(*ROW_KEY, "ids", round_trip.alias("round_trip"))
