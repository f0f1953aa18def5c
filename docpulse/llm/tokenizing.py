"""Token ids of whole texts by a public tokenizer file of the ``tokenizers`` library.

Most words of a corpus occur again and again.  Where a tokenizer drops white
space, the ids of a text are those of its white-space-separated pieces one after
another, so each piece is encoded once and looked up afterwards.  A worker process
keeps what it knows from task to task.  Other tokenizers get the whole texts.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
from pyspark import SparkContext

WORD_BPE = "word_bpe_49k.json"


def tokenizer_path(name: str = WORD_BPE, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def definition_of(path: str) -> str:
    """The tokenizer file's text; tasks get it from the driver, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def share(sc: SparkContext, path: str):
    """The tokenizer file (a few MB) as a broadcast variable."""
    return sc.broadcast(definition_of(path))


def _ends_in_letter(word: str) -> bool:
    """Whether a word is letters alone, and still ends in one when normalized: some letters become a letter and a mark."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower()[-1].isalpha())


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker process's encoder for a tokenizer."""
    return Encoder(definition)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    PROBES = ("a b", " a\n\nb ", "x.\ty", "é, ü", "1 2", "' s", "a  's . . b")

    def __init__(self, definition: str, most_kept: int = 1_500_000):
        """``most_kept``: pieces remembered before the later half of them is forgotten."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses the cores
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._known: dict[bytes, bytes] = {}
        self._stop, self._comma = self._plain([".", ","])
        self._most = most_kept
        parts = json.loads(definition)
        inner = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        splits = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, *inner[1:]]}
        #: For lower-case words, which need no normalizing and no further splitting.
        self._of_words = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": splits}))
        self._piecewise = all(self._plain([x]) == [b"".join(self._plain(x.split()))] for x in self.PROBES)
        samples = ["word", "été", "слово", "語彙"]
        self._bare = self._piecewise and self._plain(samples) == self._words(samples)

    def ids_ending_in(self, marks: str) -> list[int]:
        """The last ids of ``marks`` as the tokenizer encodes each alone."""
        found = []
        for mark in marks:
            found += self._tokenizer.encode(mark, add_special_tokens=False).ids[-1:]
        return sorted(set(found))

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of lower-case words, encoded some at a time, which is faster than one by one."""
        out: list[bytes] = []
        rows = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
        for e in self._of_words.encode_batch(rows, add_special_tokens=False):
            ids = array("I", e.ids).tobytes()
            cuts = (4 * np.flatnonzero(np.diff(e.word_ids, prepend=-1, append=-1))).tolist()
            out += [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        return out

    def _learn(self, pieces: list[bytes]) -> None:
        """Remember the ids of new pieces.  A word with a full stop or comma is its word's ids and the mark's."""
        special = [p for p in pieces if b"<" in p]
        if special:  # may spell a special token, in which case matters
            self._known.update(zip(special, self._plain([p.decode() for p in special])))
            pieces = [p for p in pieces if b"<" not in p]
        texts = b"\n".join(pieces).lower().decode().split("\n") if pieces else []
        words = [t[:-1] if t[-1] in ".," and _ends_in_letter(t[:-1]) else t for t in texts]
        ids = {"": b"", ".": self._stop, ",": self._comma}
        known = self._known.get
        ids |= {w: found for w in set(words).difference(ids) if (found := known(w.encode()))}
        new = list(set(words).difference(ids))
        letters = "\n".join(new)
        simple = self._bare and letters == letters.lower() and unicodedata.is_normalized("NFC", letters)
        plain = [w for w in new if simple and w.isalpha()]
        others = list(set(new).difference(plain))
        ids.update(zip(plain, self._words(plain)))
        ids.update(zip(others, self._plain(others)))
        self._known.update(zip(pieces, [ids[w] if len(w) == len(t) else ids[w] + ids[t[-1]] for w, t in zip(words, texts)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self._piecewise:
            return self._plain(texts)
        split = [(raw if b"<" in raw else raw.lower()).split() for raw in map(str.encode, texts)]
        if len(self._known) > self._most:  # frequent pieces are met, and so kept, first
            self._known = dict(islice(self._known.items(), self._most // 2))
        if new := set().union(*split).difference(self._known):
            self._learn(list(new))
        ids = self._known.__getitem__
        return [b"".join(map(ids, pieces)) for pieces in split]
