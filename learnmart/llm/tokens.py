"""Token ids of whole texts under a lower-casing BPE vocabulary, one distinct word at a time.

White space always separates tokens in these vocabularies, so a text's ids are those of its words in
a row. Words are told apart by hash, and each distinct word is tokenized once per worker.
"""

from __future__ import annotations

import json
import os

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from learnmart.llm.text import Block, grouped, ranges

_END = "\x01"
_MAX_WORDS = 700_000
# Latin, Greek, Cyrillic, general punctuation, kana, CJK and Hangul: all Unicode versions agree on
# which of these characters are letters.
_SETTLED = r"\x00-\u052F\u1E00-\u1FFF\u2010-\u2027\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3"


def _byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokens:
    """Ids of words under the vocabulary file ``path``, kept between calls.

    Common words go through ``tiktoken``, which merges faster; an end-of-word mark stands for the
    vocabulary's ``</w>``. Words that hold that mark, special white space, an added token or a
    character of a rarer script go through the tokenizer itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        alphabet, ranks = _byte_alphabet(), {}
        added = [token["content"] for token in rules["added_tokens"]]
        for token, number in rules["model"]["vocab"].items():
            if token not in added:
                body = token.removesuffix("</w>") or token
                ranks[bytes(alphabet[c] for c in body) + (_END.encode() if body != token else b"")] = number
        split = next(p["pattern"]["Regex"] for p in rules["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split)
        self.odd = regex.compile("|".join([r"[^\S ]", _END, f"[^{_SETTLED}]", *map(regex.escape, added)]))
        self.space = ranks[b" "]
        self.merges = tiktoken.Encoding("words", pat_str=rf"[^{_END} ]+{_END}| ", mergeable_ranks=ranks, special_tokens={})
        self.clear()

    def clear(self) -> None:
        self.places: dict[int, int] = {}
        self.ids, self.bounds = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        odd = [i for i, word in enumerate(words) if self.odd.search(word)] if self.odd.search(" ".join(words)) else []
        slow = {i: self.tokenizer.encode(words[i], add_special_tokens=False).ids for i in odd}
        plain = [w for i, w in enumerate(words) if i not in slow] if slow else words
        text = self.tokenizer.normalizer.normalize_str(" ".join(plain))
        found = np.array(self.merges.encode_ordinary(self.split.sub(rf"\g<0>{_END}", text)), dtype=np.uint32)
        breaks = np.flatnonzero(found == self.space)
        sizes = np.diff(np.concatenate([[-1], breaks, [len(found)]])) - 1
        found = found[found != self.space]
        if not slow:
            return found, sizes
        plain_parts = iter(np.split(found, np.cumsum(sizes)[:-1]))
        parts = [np.array(slow[i], dtype=np.uint32) if i in slow else next(plain_parts) for i in range(len(words))]
        return np.concatenate(parts), np.array([len(p) for p in parts])

    def texts(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block in a row, and the bounds of each text in them."""
        words = block.words()
        order, first = grouped(words.hashes)
        keys = words.hashes[order[first]].tolist()
        new = [i for i, key in enumerate(keys) if key not in self.places]
        if len(self.places) + len(new) > _MAX_WORDS:
            self.clear()
            new = list(range(len(keys)))
        if new:
            raw, at = block.data.tobytes(), order[first[new]]
            ids, sizes = self.encode([raw[s:e].decode() for s, e in
                                      zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)])
            self.places.update(zip((keys[i] for i in new), range(len(self.bounds) - 1, len(self.bounds) - 1 + len(new)),
                                   strict=True))
            self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(sizes))
            self.ids = np.append(self.ids, ids)
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.repeat([self.places[k] for k in keys], np.diff(np.append(first, len(order)))) if keys else 0
        sizes = self.bounds[place + 1] - self.bounds[place]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[ranges(self.bounds[place], sizes)], total[words.bounds]


_tables: dict[str, WordTokens] = {}


def word_tokens(path: str) -> WordTokens:
    """This process's table for a vocabulary file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _tables:
        _tables[path] = WordTokens(path)
    return _tables[path]
