"""Load the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from routegraph.llm.kernels.pretokens import Encoder

# Synthetic text with whitespace edge cases, used to detect tokenizers that merge across word boundaries.
_PROBE_TEXT = (
    "One of the things in the end:  it's 3 000 km,\n  naïve  ▁ to be\t or not . . .   "
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> tuple[tuple[bool, bytes], Encoder]:
    """Load a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file.

    Returns the serialized tokenizer for executors and an encoder. Only the driver needs access to the file.
    Raises ``ValueError`` if a token spans multiple pre-tokens, or if encoding the probe text one pre-token at a
    time differs from encoding it whole.
    """
    source = (path.endswith(".model"), Path(path).read_bytes())
    encoder = Encoder(*source)
    vocab_spans = encoder.split(
        pa.array([text.replace("▁", " ").strip(" ") for text in encoder.token_texts()])
    )
    probe_spans = encoder.split(pa.array([_PROBE_TEXT]))
    probe_ids = encoder.ids(probe_spans, probe_spans.hashes())[0].tolist()
    if (
        np.diff(vocab_spans.bounds).max() > 1
        or probe_ids != encoder.encode_plainly([_PROBE_TEXT])[0]
    ):
        raise ValueError(
            f"The tokens of {path} reach across words, so they cannot be looked up word by word."
        )
    return source, encoder
