"""Vectorized tokenization of a batch of texts, for use within a single task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedpulse.llm.arrays import lengths_to_offsets, concat_ranges


class TokenizedTexts:
    """Non-null texts, split on ASCII whitespace, concatenated and dictionary-encoded.

    ``codes`` holds each word's index into the ``distinct`` vocabulary, ``lengths`` each text's word
    count, and ``offsets`` each text's start position.
    """

    def __init__(self, texts: pa.ChunkedArray, lower_case: bool = False):
        texts = texts.combine_chunks()
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower_case else texts
        )
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        self.lengths = np.diff(self.offsets)

    def distinct_hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per distinct word, with shape ``(2, n_distinct)``."""
        words = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        digests = b"".join(map(xxhash.xxh3_128_digest, words))
        return np.frombuffer(digests, np.uint64).reshape(-1, 2).T

    def first_positions(self, counts: np.ndarray) -> np.ndarray:
        """Return the positions of the first ``counts[i]`` words of each text ``i``."""
        return concat_ranges(self.offsets[:-1], counts)
