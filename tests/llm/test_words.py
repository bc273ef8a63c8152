"""Test word splitting, fingerprints, varint encoding and batch chunking."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyweave.llm.arrays import from_varint_column, lengths_to_offsets, to_varint_column
from skyweave.llm.tasks import iter_chunks
from skyweave.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, split_into_words

TEXTS = st.lists(
    st.none()
    | st.text("abAB é日🙂\n\t\x00 ", max_size=40)
    | st.text("ab", max_size=90),
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_spans_and_fingerprints_match_regex_reference(texts):
    words = Words(pa.array(texts, pa.string()), lower=True)
    expected = [word for text in texts for word in split_into_words(text, lower=True)]
    word_indices = np.arange(len(words))
    assert words.spelled(word_indices) == expected
    assert np.diff(words.offsets).tolist() == [
        len(split_into_words(text)) for text in texts
    ]
    spans = zip(words.text_numbers, *words.character_spans(word_indices, word_indices))
    assert [
        texts[text_index][start:end].lower() for text_index, start, end in spans
    ] == expected
    for keys, strings in (
        (words.fingerprints, expected),
        (words.stems(2), [word[:2] for word in expected]),
    ):
        assert len(set(keys)) == len(set(strings)) == len(set(zip(keys, strings)))


@given(
    st.lists(
        st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=5),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, database=None)
def test_sliced_varint_column_round_trips(lists):
    flat = np.array([value for values in lists for value in values], np.uint64)
    values, offsets = from_varint_column(
        to_varint_column(flat, lengths_to_offsets(np.array(list(map(len, lists)))))[1:]
    )
    assert [
        values[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == lists[1:]


def test_chunking_preserves_rows_and_order():
    batch = pa.record_batch({"text": EDGE_CASE_TEXTS * 3})
    chunks = list(iter_chunks([batch.slice(0, 0), batch], "text", 1000))
    assert len(chunks) > 3 and all(map(len, chunks))
    assert [
        text for chunk in chunks for text in chunk["text"].to_pylist()
    ] == EDGE_CASE_TEXTS * 3
