"""Token ids of many words in few calls of a tokenizer."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

#: Words that the tokenizer gets as one text.
GROUPED = 50


class WordTokenizer:
    """A tokenizer file whose tokens never span white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        marks = [(t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.mark, self.mark_id = (marks[0][0].encode(), marks[0][1]) if marks else (b"", 0)

    def of_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids start and end."""
        if self.mark and self.mark not in b" ".join(words):  # a special token keeps words apart
            groups = (self.mark.join(words[at : at + GROUPED]) + self.mark for at in range(0, len(words), GROUPED))
            found = self.tokenizer.encode_batch_fast([g.decode("utf-8", "replace") for g in groups], add_special_tokens=False)
            ids = np.concatenate([np.array(f.ids, np.int64) for f in found])
            ends = np.flatnonzero(ids == self.mark_id)
        else:
            found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
            ids = np.array([i for f in found for i in [*f.ids, -1]], np.int64)
            ends = np.flatnonzero(ids == -1)
        return ids, np.concatenate([[0], ends[:-1] + 1]), ends

    def of_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids
