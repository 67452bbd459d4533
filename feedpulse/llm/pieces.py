"""SentencePiece encoding and decoding, using a Viterbi search vectorized across words.

Pieces never cross a word boundary, so each distinct word in a batch is segmented once. Words of
equal length are processed together, one character per step: the hashes of all substrings ending at
that character are looked up in the sorted piece keys, and a vectorized argmax selects the
backpointers.

For a unigram model, scores are log probabilities and the ids match SentencePiece's output. A BPE
model has only ranks, which are converted to log probabilities using Zipf's law. The resulting ids
decode to the same text, but represent the most likely segmentation, which may differ from the one
produced by BPE merges.
"""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedpulse.llm.arrays import (
    HASH_BASES,
    to_list_array,
    changes,
    lengths_to_offsets,
    slices_by_weight,
)

_SPACE_MARKER = "▁"

# As in SentencePiece, an unknown character scores this much below the least likely piece.
_UNKNOWN_PENALTY = 10.0

# Batch size for conversion, in bytes of text or number of ids.
_BATCH_SIZE = 6 << 20

# Number of leading hash bits used for the prefix index into the sorted keys.
_HASH_INDEX_BITS = 18


class PieceModel:
    """A SentencePiece model with its vocabulary indexed for vectorized lookups."""

    def __init__(self, model_file: str):
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=Path(model_file).read_bytes()
        )
        pieces = processor.id_to_piece(list(range(len(processor))))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = np.array(
            [
                i
                for i in range(len(pieces))
                if not any(check(i) for check in special_checks)
            ]
        )
        if any(_SPACE_MARKER in pieces[i].lstrip(_SPACE_MARKER) for i in ids):
            raise ValueError("models whose pieces span several words are not supported")
        scores = _log_probabilities(np.array(processor.get_score(ids.tolist())))
        keys = np.array([_hash_piece(pieces[i]) for i in ids], np.uint64)
        order = np.argsort(keys)

        self.end_id = processor.eos_id()
        self._normalizer = processor
        self._unknown_id = processor.unk_id()
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        hash_prefixes = np.arange(1 << _HASH_INDEX_BITS, dtype=np.uint64) << (
            64 - _HASH_INDEX_BITS
        )
        self._directory = np.searchsorted(self._keys, hash_prefixes).astype(np.int32)
        self._ids = np.append(ids[order], self._unknown_id).astype(np.int32)
        self._scores = np.append(scores[order], -np.inf)
        self._unknown_score = scores.min() - _UNKNOWN_PENALTY
        self._longest = max(len(pieces[i]) for i in ids)
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{b:02X}>" for b in range(256)]), np.int32
        )
        self._has_bytes = processor.is_byte(int(self._byte_ids[0]))
        self._added_space = (
            " " if processor.normalize("a").startswith(_SPACE_MARKER) else ""
        )
        self._surfaces = pa.array(
            [_get_surface_form(processor, i) for i in range(len(pieces))], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as lists of piece ids. The input must not contain nulls."""
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        words, n_words = _split_words(
            [self._normalizer.normalize(text) for text in raw_texts]
        )
        encoded = words.dictionary_encode()
        ids_by_word = self._segment(encoded.dictionary).take(encoded.indices)
        offsets = ids_by_word.offsets.to_numpy()[lengths_to_offsets(n_words)]
        return pa.ListArray.from_arrays(offsets, ids_by_word.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids into texts."""
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        surfaces = to_list_array(
            self._surfaces.take(ids), id_lists.value_lengths().to_numpy()
        )
        decoded = (
            raw.decode(errors="replace")
            for raw in pc.binary_join(surfaces, b"").to_pylist()
        )
        return pa.array(
            [text.removeprefix(self._added_space) for text in decoded], pa.string()
        )

    def _segment(self, words: pa.StringArray) -> pa.ListArray:
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        chars = pc.binary_join(to_list_array(words, [len(words)]), "")[0].as_py()
        chars = np.frombuffer(chars.encode("utf-32-le"), np.uint32)
        # Each piece id is stored at the position of the piece's last character.
        best_ids = np.full(len(chars), -1, np.int32)
        for length in np.unique(lengths):
            starts = offsets[:-1][lengths == length]
            for chunk_starts in np.array_split(starts, len(starts) // 4096 + 1):
                positions = np.arange(length)[:, None] + chunk_starts
                best_ids[positions] = self._viterbi(chars[positions])

        is_unknown = best_ids == self._unknown_id
        n_ids = (best_ids >= 0).astype(np.int64)
        if self._has_bytes:
            unknown_chars = chars[is_unknown]
            n_ids[is_unknown] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], unknown_chars, "right"
            )
            utf8 = np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids = np.repeat(best_ids, n_ids)
            ids[ids == self._unknown_id] = self._byte_ids[utf8]
        else:
            is_repeated_unknown = is_unknown & ~changes(is_unknown)
            is_repeated_unknown[offsets[:-1]] = False
            n_ids[is_repeated_unknown] = 0
            ids = np.repeat(best_ids, n_ids)
        return to_list_array(ids, np.diff(lengths_to_offsets(n_ids)[offsets]))

    def _viterbi(self, chars: np.ndarray) -> np.ndarray:
        """Find the best segmentation of each word, given one word per column.

        The result holds each piece's id in the row of its last character, and -1 elsewhere.
        """
        length, n_words = chars.shape
        word_idx = np.arange(n_words)
        hashes = np.zeros((length, n_words), np.uint64)
        best_scores = np.zeros((length + 1, n_words))
        backpointers, piece_ids = np.empty((2, length, n_words), np.int32)
        for end in range(length):
            starts = slice(max(end + 1 - self._longest, 0), end + 1)
            hashes[starts] = (hashes[starts] + (chars[end] + 1)) * HASH_BASES[0]
            slots = self._probe(hashes[starts])
            scores = self._scores[slots]
            scores[-1] = np.maximum(scores[-1], self._unknown_score)
            scores += best_scores[starts]
            best_idx = scores.argmax(axis=0)
            best_scores[end + 1] = scores[best_idx, word_idx]
            backpointers[end], piece_ids[end] = (
                starts.start + best_idx - 1,
                self._ids[slots[best_idx, word_idx]],
            )

        best_ids = np.full((length, n_words), -1, np.int32)
        pos = np.full(n_words, length - 1)
        while len(word_idx):
            best_ids[pos, word_idx] = piece_ids[pos, word_idx]
            pos = backpointers[pos, word_idx]
            pos, word_idx = pos[pos >= 0], word_idx[pos >= 0]
        return best_ids

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's index in the sorted keys, or -1 if it is missing.

        Uses linear probing, starting from the position given by the prefix index.
        """
        queries = hashes.ravel()
        slots = self._directory[
            (queries >> (64 - _HASH_INDEX_BITS)).view(np.int64)
        ].astype(np.int64)
        pending = np.flatnonzero(self._keys[slots] < queries)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys[slots[pending]] < queries[pending]]
        return np.where(self._keys[slots] == queries, slots, -1).reshape(hashes.shape)


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Replace the ``text`` column with its encoded ``piece_ids``.

    Null text returns null, and empty text returns an empty array. Texts and words are never
    truncated. Out-of-vocabulary characters fall back to their UTF-8 bytes, or to the unknown piece
    if the model has no byte pieces. As in SentencePiece, U+2581 is treated as a space. Ties between
    equally likely segmentations resolve to the one with the longer last piece. Rows are encoded
    independently, so duplicates and empty input need no special handling. Other columns are
    preserved, except that an existing ``piece_ids`` column is overwritten.
    """
    texts = docs.withColumn("piece_ids", col("text").cast("string")).drop("text")
    return _convert_column(
        texts, "piece_ids", "array<int>", model.encode, pc.binary_length
    )


def count_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Like :func:`encode`, but replace ``text`` with only its piece count, ``n_pieces``."""

    def count_ids(texts: pa.Array) -> pa.Array:
        return model.encode(texts).value_lengths()

    texts = docs.withColumn("n_pieces", col("text").cast("string")).drop("text")
    return _convert_column(texts, "n_pieces", "int", count_ids, pc.binary_length)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Replace the ``piece_ids`` column with its decoded ``text``.

    A null array returns null, and an empty array returns an empty string. Control pieces produce no
    text. Null and out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes become
    U+FFFD. Other columns are preserved, except that an existing ``text`` column is overwritten.
    """
    ids = df.withColumn("text", col("piece_ids")).drop("piece_ids")
    return _convert_column(ids, "text", "string", model.decode, pc.list_value_length)


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """:func:`encode` and :func:`decode` in one pass, giving ``piece_ids`` and decoded ``text``."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, model.decode(ids)], ["piece_ids", "text"]
        )

    result_type = "struct<piece_ids: array<int>, text: string>"
    converted = _convert_column(
        docs, "text", result_type, encode_and_decode, pc.binary_length
    )
    return converted.withColumns(
        {name: col("text")[name] for name in ("piece_ids", "text")}
    )


def _convert_column(
    df: DataFrame, name: str, new_type: str, convert: Callable, size_of: Callable
) -> DataFrame:
    """Apply ``convert`` to the non-null values of one column, in chunks of bounded size."""

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_weight(
                size_of(batch[name]).fill_null(0).to_numpy(), _BATCH_SIZE
            ):
                values = batch[name][chunk]
                is_null = values.is_null().to_numpy(zero_copy_only=False)
                indices = pa.array(np.cumsum(~is_null) - 1, mask=is_null)
                converted = convert(values.drop_null()).take(indices)
                yield batch[chunk].set_column(
                    batch.schema.get_field_index(name), name, converted
                )

    return df.mapInArrow(
        convert_batches, df.withColumn(name, lit(None).cast(new_type)).schema
    )


def _split_words(texts: list[bytes]) -> tuple[pa.StringArray, np.ndarray]:
    """Split normalized texts before each run of space markers.

    Returns the words and the word count of each text.
    """
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    utf8 = np.frombuffer(data, np.uint8)
    marker = _SPACE_MARKER.encode()
    marker_pos = np.flatnonzero(utf8 == marker[0])
    marker_pos = marker_pos[
        (utf8[marker_pos + 1] == marker[1]) & (utf8[marker_pos + 2] == marker[2])
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        marker_pos[changes(marker_pos - len(marker) * np.arange(len(marker_pos)))]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.string(), len(boundaries) - 1, buffers)
    return words, np.diff(np.searchsorted(boundaries, offsets))


def _hash_piece(piece: str) -> int:
    value = 0
    for char in piece:
        value = (value + ord(char) + 1) * HASH_BASES[0] % 2**64
    return value


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return scores unchanged, or Zipf log probabilities if they are all integers (ranks)."""
    if np.any(scores != np.round(scores)):
        return scores
    weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
    return np.log(weights / weights.sum())


def _get_surface_form(
    processor: sentencepiece.SentencePieceProcessor, piece_id: int
) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return piece.replace(_SPACE_MARKER, " ").encode()
