"""Byte-pair token ids of whole text columns, without encoding a word twice.

The encoding splits a text at single spaces and line breaks before it merges bytes, so
the ids of a text are those of its words one after the other.  A column's words are
made distinct with Arrow, each is encoded once, and the texts are put together again
from the encoded words with array operations.  Texts with other white space, white
space in a row or a special token's name are encoded whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes put together in one step.
STEP_BYTES = 4 << 20
# How byte-level encodings of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts that are encoded whole: white space other than single inner spaces and line
# breaks, or the special token.
_WHOLE = (
    r"[ \n][ \n]|^[ \n]|[ \n]\z|<\|endoftext\|>"
    r"|[\t\r\x0b\x0c\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
# Put before a text's first word, which has no space before it.
_FIRST = "\r"


class TextEncoder:
    """Encoder for ``<name>.json``, a tokenizer file, which must have its ranks beside
    it in ``<name>.tiktoken``."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(tokenizer_file)
        with open(os.path.splitext(tokenizer_file)[0] + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
        self.words = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.border = ranks[b"\t"]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and where each word's ids start."""
        forms = pc.if_else(
            pc.starts_with(words, _FIRST),
            pc.replace_substring(words, _FIRST, ""),
            pc.if_else(pc.starts_with(words, "\n"), words, pc.binary_join_element_wise(" ", words, "")),
        )
        ids, starts, total = [np.zeros(0, dtype=np.uint32)], [np.zeros(1, dtype=np.int64)], 0
        for at in range(0, len(forms), 50_000):
            # A tab between two words never joins either of them.
            some = pa.ListArray.from_arrays([0, min(50_000, len(forms) - at)], forms.slice(at, 50_000))
            got = self.words.encode_to_numpy(pc.binary_join(some, "\t")[0].as_py() + "\t")
            ends = np.flatnonzero(got == self.border)
            starts.append(total + ends - np.arange(len(ends)))
            ids.append(got[got != self.border])
            total += len(ids[-1])
        return np.concatenate(ids), np.concatenate(starts)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text in order; a null text has none."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, _WHOLE).to_numpy(zero_copy_only=False)
        marked = pc.binary_join_element_wise(_FIRST, pc.if_else(pa.array(whole), "", texts), "")
        words = pc.split_pattern(pc.replace_substring(marked, "\n", " \n"), " ")
        bounds, coded = words.offsets.to_numpy(), words.flatten().dictionary_encode()
        ids, starts = self._encode_words(coded.dictionary)
        lengths, index = np.diff(starts), coded.indices.to_numpy()
        bounds = bounds - bounds[0]
        step = max(1, STEP_BYTES // max(1, pc.sum(pc.binary_length(texts)).as_py() // max(1, len(texts)) or 1))
        for at in range(0, len(texts), step):
            to = min(at + step, len(texts))
            own = index[bounds[at] : bounds[to]]
            sizes = lengths[own]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            together = ids[np.repeat(starts[own] - ends[:-1], sizes) + np.arange(ends[-1])]
            cuts = ends[bounds[at : to + 1] - bounds[at]]
            for i in range(at, to):
                if whole[i]:
                    yield np.array(self.whole.encode(texts[i].as_py(), add_special_tokens=False).ids, dtype=np.uint32)
                else:
                    yield together[cuts[i - at] : cuts[i - at + 1]]


def byte_slices(batch: pa.RecordBatch, column: int, most_bytes: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts have about ``most_bytes`` in all."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        if end > begin:
            yield batch.slice(int(begin), int(end - begin))
