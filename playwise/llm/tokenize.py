"""Turning texts into token ids inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from string import ascii_letters, punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

# Most distinct words whose ids a task keeps at hand, in two halves: the words met since the
# last half was full, and those met before that.
CACHED_WORDS = 300_000
# Stands between the words that are encoded together.
MARK = "\x01"
TOGETHER = 1000


def stays_letters(word: str) -> bool:
    """Whether a word of letters has only letters after normalising and lower-casing."""
    return is_normalized("NFC", word) and word.lower().isalpha()


# Letters, and the punctuation after them. Words with rarer letters are looked up whole.
APART = rf"^(?P<letters>[{''.join(c for c in map(chr, range(0x600)) if stays_letters(c))}]+)(?P<tail>[{re.escape(punctuation)}]*)$"


class TextEncoder:
    """Token ids of texts with a vocabulary that drops white space, such as a BPE
    with word ends.

    Such a tokenizer treats every white-space separated word by itself, so ids are
    looked up per word and only new words are encoded, many in one call. Where it also
    treats letters and the punctuation after them apart, the two are looked up apart.
    The ids equal ``Tokenizer.encode(text, add_special_tokens=False).ids``.
    """

    def __init__(self, path: str):
        # Spark has already given every core a task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.direct = None
        self.mark = self._encode(MARK)
        self.known: dict[str, bytes] = {"": b""}
        self.before: dict[str, bytes] = {}
        self.folds = np.array_equal(self._encode("Ab CD"), self._encode("ab cd"))
        # Whether an id ends a run of letters, if the vocabulary marks word ends.
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        apart = np.concatenate([self._encode("ab"), self._encode("?!")])
        self.splits = bool(suffix) and len(self.mark) == 1 and np.array_equal(self._encode("ab?!"), apart)
        self.direct = self._model()

    def _plain(self, text: str) -> str:
        """``text`` with spaces between its words, in lower case where that changes no
        id: the vocabulary ignores case and no special token can be meant."""
        if self.folds and text.isascii() and "<" not in text:
            text = text.lower()
        return text.replace("\n", " ").replace("\t", " ")

    def _encode(self, text: str) -> np.ndarray:
        if self.direct and text.isascii() and text.replace(" ", "").isalpha():
            # Normalising and cutting such a text only finds its words, at three times the cost of their ids.
            return np.array([token.id for word in text.lower().split() for token in self.direct.tokenize(word)], "<u4")
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _model(self) -> Model | None:
        """The vocabulary's model, if ASCII letters reach it as they are, in lower case."""
        parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not self.folds or None in parts or any(t.content.isalpha() for t in self.tokenizer.get_added_tokens_decoder().values()):
            return None
        cut = parts[1].pre_tokenize_str(parts[0].normalize_str(f"{ascii_letters} {ascii_letters}"))
        return self.tokenizer.model if [word for word, _ in cut] == [ascii_letters.lower()] * 2 else None

    def _learn(self, words: list[str]) -> None:
        """Encode words, with a mark between them."""
        for at in range(0, len(words), TOGETHER):
            part = words[at:at + TOGETHER]
            ids = self._encode(f" {MARK} ".join(part))
            self._keep(part, ids, np.append(np.flatnonzero(ids == self.mark[0]), len(ids)), 1)

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters only: each is one run, whose last id says so."""
        for at in range(0, len(words), TOGETHER):
            part = words[at:at + TOGETHER]
            ids = self._encode(" ".join(part))
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(part):
                self._keep(part, ids, ends, 0)
            else:
                # Normalising gave some word a character that is no letter.
                self._learn(part)

    def _keep(self, words: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (ends * 4).tolist()):
            self.known[word] = data[start:end]
            start = end + 4 * gap

    def _lookup(self, strings: pa.Array) -> pa.Array:
        """The ids of every string, each distinct one looked up once."""
        strings = strings.dictionary_encode()
        words = strings.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = {word for word in words if word not in self.known}
        again = {word: self.before[word] for word in new if word in self.before}
        self.known.update(again)
        new.difference_update(again)
        if self.splits:
            letters = [word for word in new if word.isalpha() and (word.isascii() or stays_letters(word))]
            self._learn_letters([word for word in letters if word.isascii()])
            self._learn_letters([word for word in letters if not word.isascii()])
            new.difference_update(letters)
        alone = [word for word in new if MARK in word] if len(self.mark) == 1 else new
        for word in alone:
            self.known[word] = self._encode(word).tobytes()
        self._learn(list(new.difference(alone)))
        return pa.array(list(map(self.known.__getitem__, words)), pa.large_binary()).take(strings.indices)

    def ids(self, texts: list[str], end: int) -> list[bytes]:
        """For each text its ids and then ``end``, as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED_WORDS // 2:
            self.known, self.before = {"": b""}, self.known
        texts = pc.split_pattern(pa.array(map(self._plain, texts), pa.large_string()), " ")
        words = texts.flatten().dictionary_encode()
        if self.splits:
            letters, tail = pc.extract_regex(words.dictionary, APART).flatten()
            ids = pc.binary_join_element_wise(self._lookup(pc.coalesce(letters, words.dictionary)), self._lookup(tail.fill_null("")),
                                              pa.scalar(b"", pa.large_binary()))
        else:
            ids = self._lookup(words.dictionary)
        ids = ids.take(words.indices)
        _, starts, data = ids.buffers()
        cuts = np.frombuffer(starts, "<i8", len(ids) + 1)[texts.offsets.to_numpy()].tolist()
        last = end.to_bytes(4, "little")
        return [data[start:stop].to_pybytes() + last for start, stop in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, kept with its known words for the next tasks of
    the same Python process."""
    return TextEncoder(path)
