import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.words import Words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé1 .\n\0中😀", max_size=30), max_size=5))
def test_words_and_offsets_match_regex_reference(texts):
    words = Words.of(texts)
    hash_by_word = {}
    for i, text in enumerate(texts):
        word_slice = slice(words.bounds[i], words.bounds[i + 1])
        matches = list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", text))
        assert list(
            zip(words.starts[word_slice], words.ends[word_slice], strict=True)
        ) == [match.span() for match in matches]
        for match, word_hash in zip(matches, words.hashes[word_slice], strict=True):
            assert hash_by_word.setdefault(match[0].lower(), word_hash) == word_hash
    assert len(set(hash_by_word.values())) == len(hash_by_word)


def test_ngrams_depend_on_word_order_and_stop_at_text_boundaries():
    ngrams = Words.of(["a b", "c", "A, b", "d", "b a"]).grams(3)
    assert ngrams[0] == ngrams[3] != ngrams[6]
