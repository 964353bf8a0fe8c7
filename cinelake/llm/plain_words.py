"""Words for comparing texts across formats: letters, digits and all characters beyond ASCII, with A-Z in lower case."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cinelake.llm.words import as_strings, split_words, text_bytes

#: Bytes of words stay as they are, all others become spaces.
_PLAIN = np.full(256, ord(" "), np.uint8)
for _first, _last in ((ord("0"), ord("9")), (ord("a"), ord("z")), (0x80, 0xFF)):
    _PLAIN[_first:_last + 1] = np.arange(_first, _last + 1)


def plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and for each text the position of its first word (plus the total). Nulls have none."""
    raw, bounds = text_bytes(texts, lower=True)
    return split_words(as_strings(_PLAIN[raw], bounds))
