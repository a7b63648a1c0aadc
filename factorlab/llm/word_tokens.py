"""Fast token ids of whole texts for tokenizers that work word by word."""

from __future__ import annotations

import json
import os

import numpy as np
from tokenizers import Tokenizer

END_OF_WORD = "</w>"
TRAILING = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class WordTokenizer:
    """The ids that the tokenizers library gives for a text, each word looked up once encoded.

    For BPE models that lower-case, drop white space, keep letters apart from other characters and
    mark the end of a word. Most new words are plain letters with marks after them. Their letters
    need none of the library's normalisation and go through the bare BPE model, many at a time; all
    other words are encoded in full.
    """

    def __init__(self, spec: str, max_words: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.full = Tokenizer.from_str(spec)
        bytes_only = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        bare = {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, bytes_only]}}
        self.bare = Tokenizer.from_str(json.dumps(json.loads(spec) | bare))
        size = self.full.get_vocab_size()
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.ends_word = np.zeros(size, bool)
        self.ends_word[[i for t, i in self.bare.get_vocab().items() if t.endswith(END_OF_WORD)]] = True
        self.max_words = max_words
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, bytes] = {"": b""}
        self.letters: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as packed integers of type ``kind``."""
        if len(self.known) > self.max_words:
            self.clear()
        words = [t.replace("\n", " ").split(" ") for t in texts]
        found = [list(map(self.known.get, w)) for w in words]
        gaps = [[i for i, ids in enumerate(f) if ids is None] for f in found]
        self.learn({w[i] for w, gap in zip(words, gaps) for i in gap})
        for w, f, gap in zip(words, found, gaps):
            for i in gap:
                f[i] = self.known[w[i]]
        return [b"".join(f) for f in found]

    def learn(self, new: set[str]) -> None:
        plain, other = [], set()
        for word in new:
            letters = word.rstrip(TRAILING)
            if letters.isalpha() and (letters.isascii() or len(letters.encode("latin-1", "ignore")) == len(letters)):
                plain.append((word, letters.lower(), word[len(letters) :]))
            else:
                other.add(word)
        self.learn_letters(list({p[1] for p in plain if p[1] not in self.letters}))
        other = list(other | {p[2] for p in plain if p[2] not in self.known})
        for word, found in zip(other, self.full.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, self.kind).tobytes()
        for word, letters, marks in plain:
            self.known[word] = self.letters[letters] + self.known[marks]

    def learn_letters(self, new: list[str]) -> None:
        found = self.bare.encode_batch_fast([" ".join(new[i : i + 500]) for i in range(0, len(new), 500)], add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, self.kind), *(np.array(f.ids, self.kind) for f in found)])
        ends = ((np.nonzero(self.ends_word[ids])[0] + 1) * self.kind.itemsize).tolist()
        packed = ids.tobytes()
        self.letters.update(zip(new, (packed[a:b] for a, b in zip([0, *ends], ends)), strict=True))
