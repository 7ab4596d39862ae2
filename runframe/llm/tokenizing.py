"""Encode texts as token ids with the `tokenizers` library, caching the result for each word."""

from array import array
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_WORD_CACHE_SIZE = 750_000

# Latin-1 letters, whose normalisation does not depend on the neighbouring letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[.,;:!?#$%&*)]*)$"

# Synthetic text to detect whether whitespace, case or trailing punctuation affect a word's tokens.
_PROBE_TEXT = "The  cat's\tHAT, unbelievably. Zq\n\nx.y, 1,234. naïve Éte!\r\nIt'S <|a|> qzxv.,$ 猫 "


def build_text_encoder(
    tokenizer_json: str,
) -> Callable[[pa.StringArray], pa.BinaryArray]:
    """Build a function that encodes texts as 32-bit token ids, given a tokenizer's JSON definition.

    No special tokens, truncation or padding are applied. If the tokenizer lowercases and splits on
    whitespace and punctuation, a text's ids are the concatenation of its words' ids. These are then
    cached per word, which is several times faster. Other tokenizers encode each text as a whole.
    """
    encoder = _Encoder(Tokenizer.from_str(tokenizer_json))
    probe = pa.array([_PROBE_TEXT])
    return (
        encoder.by_words
        if encoder.by_words(probe) == encoder.whole(probe)
        else encoder.whole
    )


class _BoundedCache(dict):
    """A memoisation cache for a function of strings, cleared when it reaches its size limit."""

    def __init__(self, function: Callable[[str], bytes]):
        self.function = function

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        self[word] = ids = self.function(word)
        return ids

    def of_all(self, words: pa.StringArray) -> pa.BinaryArray:
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(list(map(self.__getitem__, distinct)), pa.binary()).take(
            encoded.indices
        )


class _Encoder:
    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenize = tokenizer.model.tokenize
        char_map = {
            ord(letter): _preprocess_letter(letter, tokenizer) for letter in _LETTERS
        }

        def encode_text(text: str) -> bytes:
            return array(
                "I", tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()

        def encode_letters(letters: str) -> bytes:
            tokens = tokenize(letters.translate(char_map))
            return array("I", [token.id for token in tokens]).tobytes()

        self.any_text = encode_text
        self.letters = _BoundedCache(encode_letters)
        self.others = _BoundedCache(encode_text)

    def whole(self, texts: pa.StringArray) -> pa.BinaryArray:
        return pa.array([self.any_text(text.as_py()) for text in texts], pa.binary())

    def by_words(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Encode word by word, passing a plain word's letters directly to the tokenizer's model."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        letters, punctuation = pc.extract_regex(words.dictionary, _PLAIN_WORD).flatten()
        letter_ids = self.letters.of_all(pc.ascii_lower(letters.fill_null("")))
        other_ids = self.others.of_all(pc.coalesce(punctuation, words.dictionary))
        ids = pc.binary_join_element_wise(letter_ids, other_ids, b"").take(
            words.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")


def _preprocess_letter(letter: str, tokenizer: Tokenizer) -> str:
    """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    normalized = letter if normalizer is None else normalizer.normalize_str(letter)
    pieces = (
        [(normalized, None)]
        if pre_tokenizer is None
        else pre_tokenizer.pre_tokenize_str(normalized)
    )
    return "".join(piece for piece, _ in pieces)
