"""Tokenization for the language models: lower-case ASCII letters, split on whitespace and append an end token."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words are never empty, so the end token cannot collide with a real token.
END_TOKEN = ""


class Tokens(NamedTuple):
    """Dictionary-encoded tokens of a slice of texts: the vocabulary, each token's index in it, and per-text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize non-null texts. Appending a space and left-trimming makes the split end in one empty token."""
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), END_TOKEN, " "
        )
        token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
        encoded = token_lists.values.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.offsets.to_numpy(),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, self.offsets[:-1])
