"""Token ids of whole texts, with a cache of words that a task has seen.

The tokenizers library does the encoding. Both kinds of vocabulary used here
split a text before a single space, around a single line break and between a
letter or digit and a mark, and encode each part alone, so a part's ids can be
kept and reused: natural text repeats its words. Arrow cuts the texts, looks up
the distinct parts and puts their ids in place, so Python handles new parts only.
One that is a word of Latin letters goes straight to the tokenizer's BPE model;
every other goes through its whole chain of normaliser, splitter and model.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

MAX_CACHED_WORDS = 1_000_000  # of about 50 bytes each, ids included
MAX_CACHED_WORD_LENGTH = 48
BATCH = 20_000
ENCODED_BYTES = 8 << 20  # of text at once: the more, the fewer distinct parts to each text

LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# A mark behind one of these starts a token of its own; behind other characters it may not.
MARK_IN_WORD = "([0-9A-Za-zÀ-ÖØ-öø-ÿ])([,.!?;:])"
# A space between other white space can share a token with what stands before it.
SPACE_IN_SPACE = re.compile(r" [^\S ](?<=[^\S ] [^\S ])")
# A line break beside other white space can share a token with it; a single space after it can't.
BREAK_IN_SPACE = re.compile(r"\n(?<=\s\n)"), re.compile(r"\n[^\S ]")
# Byte-level vocabularies write a byte that is no printable Latin-1 character as a character from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def marked_text(text: str) -> str | None:
    """The text with a NUL between parts that tokenizers encode alone; none where a run of white space forbids cutting."""
    if "  " in text or "\0" in text or SPACE_IN_SPACE.search(text):
        return None
    if "\n" in text and not any(pattern.search(text) for pattern in BREAK_IN_SPACE):
        text = text.replace("\n", "\0\n\0")
    return text.replace(" ", "\0 ")


class TextEncoder:
    """Encodes texts to unsigned 32-bit ids in the machine's byte order (little-endian on all common ones), as the tokenizer does without special tokens.

    A run of several spaces is one unit for byte-level vocabularies, so texts
    that hold one are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import pyarrow as pa
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.lower_case = self.tokenizer.normalizer is not None
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _encode_latin(self, words: list[str]) -> list[bytes]:
        """Ids of words of Latin letters, each with the space before it if any."""
        if not words:
            return []
        text = "\0".join(words)
        if self.lower_case:
            text = text.replace(" ", "").lower()
        symbols = text.encode().decode("latin-1").translate(BYTE_CHARACTERS).split(chr(BYTE_CHARACTERS[0]))
        tokenize = self.model.tokenize
        return [array("I", [t.id for t in tokenize(word)]).tobytes() for word in symbols]

    def _encode_whole(self, parts: list[str]) -> list[bytes]:
        out = []
        for start in range(0, len(parts), BATCH):
            encoded = self.tokenizer.encode_batch_fast(parts[start : start + BATCH], add_special_tokens=False)
            out += [array("I", e.ids).tobytes() for e in encoded]
        return out

    def _encode_new(self, parts: list[str]) -> list[bytes]:
        latin = list(filter(LATIN_WORD.fullmatch, parts))
        found = dict(zip(latin, self._encode_latin(latin)))
        others = [part for part in parts if part not in found]
        found.update(zip(others, self._encode_whole(others)))
        return [found[part] for part in parts]

    def _part_ids(self, parts):
        """The ids of distinct parts; the cache takes in new ones and, once full, keeps only these parts."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        places = pc.index_in(parts, value_set=self.words).fill_null(-1).to_numpy()
        is_new = places < 0
        new = parts.filter(pa.array(is_new))
        new_ids = pa.array(self._encode_new(new.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        places = np.where(is_new, len(self.ids) + np.cumsum(is_new) - 1, places)
        ids = pa.concat_arrays([self.ids, new_ids])
        found = ids.take(pa.array(places))
        full = len(ids) > MAX_CACHED_WORDS
        words, ids = (parts, found) if full else (pa.concat_arrays([self.words, new]), ids)
        short = pc.less_equal(pc.binary_length(words), MAX_CACHED_WORD_LENGTH)
        self.words, self.ids = words.filter(short), ids.filter(short)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, in order."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        marked = [marked_text(text) for text in texts]
        whole = iter(self._encode_whole([text for text, cut in zip(texts, marked) if cut is None]))
        cut = pa.array([cut for cut in marked if cut is not None], pa.large_string())
        split = pc.split_pattern(pc.replace_substring_regex(cut, MARK_IN_WORD, "\\1\0\\2"), "\0")
        parts = split.values.dictionary_encode()
        ids = self._part_ids(parts.dictionary).take(parts.indices)
        _, ends, data = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist() if len(ids) else []
        data = memoryview(data or b"")
        cut_ids = (bytes(data[start:end]) for start, end in zip(bounds, bounds[1:]))
        return [next(whole) if cut is None else next(cut_ids) for cut in marked]


@cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process: tasks that run in it one after another share its known words."""
    return TextEncoder(path)
