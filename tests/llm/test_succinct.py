"""Tests for succinct data structures against list-based reference implementations."""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as some

from gridledger.llm.arrays import dense_ranks, lengths_to_offsets, sliding_minimum
from gridledger.llm.parcels import encode_payloads, decode_payloads
from gridledger.llm.shared_files import mmap_arrays, write_arrays
from gridledger.llm.succinct.elias_fano import EliasFano
from gridledger.llm.succinct.fm_index import SEPARATOR, FmIndex
from gridledger.llm.words import split_terms, split_words
from tests.llm.support import words_of

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
integer_lists = some.lists(
    some.integers(0, 40) | some.integers(0, 5000) | some.integers(0, 2**64 - 1),
    max_size=400,
)


@thorough_settings
@given(integer_lists | some.lists(some.integers(0, 900), max_size=400), integer_lists)
def test_elias_fano_round_trips_values_and_finds_successors(values, probes):
    values, probes = sorted(values), probes + values
    encoded = EliasFano.encode(np.array(values, np.uint64))
    assert encoded.take(np.arange(len(values))).tolist() == values
    indices, found = encoded.successor(np.array(probes, np.uint64))
    assert indices.tolist() == [bisect_left(values, probe) for probe in probes]
    assert found.tolist() == [probe in values for probe in probes]


def test_elias_fano_has_near_optimal_size_and_reads_from_mmap(tmp_path):
    offsets = lengths_to_offsets(np.random.default_rng(1).integers(1, 2000, 100_000))
    write_arrays(f"{tmp_path}/index", EliasFano.encode(offsets).arrays("offsets"))
    mapped = mmap_arrays(f"file:{tmp_path}/index")
    assert not any(
        array.flags.owndata or array.flags.writeable for array in mapped.values()
    )
    assert (
        8 * sum(array.nbytes for array in mapped.values()) / len(offsets)
        < np.log2(1000) + 2.5
    )
    assert (
        EliasFano.from_arrays(mapped, "offsets").take(np.arange(len(offsets)))
        == offsets
    ).all()


@thorough_settings
@given(
    some.lists(some.text("abc", min_size=1, max_size=60), min_size=1),
    some.lists(some.text("abcd", max_size=60)),
)
def test_matching_statistics_agree_with_brute_force_search(passages, patterns):
    text, patterns = "".join(f"{passage}|" for passage in passages), [
        *patterns,
        "".join(passages),
    ]
    alphabet = {
        char: symbol for symbol, char in enumerate(sorted(set(text) - {"|"}), start=1)
    }

    def to_symbols(chars: str) -> np.ndarray:
        return np.array([alphabet.get(char, SEPARATOR) for char in chars], np.int64)

    match_lengths = FmIndex(to_symbols(text)).matching_statistics(
        to_symbols("".join(patterns)), lengths_to_offsets(list(map(len, patterns)))
    )
    suffixes = (
        pattern[start : start + 61]
        for pattern in patterns
        for start in range(len(pattern))
    )
    assert match_lengths.tolist() == [
        max(length for length in range(len(suffix) + 1) if suffix[:length] in text)
        for suffix in suffixes
    ]


@thorough_settings
@given(some.lists(some.text(" \n\x0b\x1c\u00a0aé\x00", max_size=40), min_size=2))
def test_split_words_matches_regex_and_hashes_are_equal_iff_words_are(texts):
    words = split_words(pa.array(texts)[1:])
    expected = [word for text in texts[1:] for word in words_of(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts[1:]]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(words.hashes()))
        == len(set(expected))
    )


def test_terms_ignore_case_and_punctuation():
    assert split_terms(pa.array(["«Été» — it’s 2nd!"])).strings().to_pylist() == [
        "été",
        "it",
        "s",
        "2nd",
    ]


@thorough_settings
@given(integer_lists, some.integers(1, 70))
def test_dense_ranks_and_sliding_minimum(values, width):
    distinct, ranks = dense_ranks(np.array(values, np.uint64))
    assert (
        distinct.tolist() == sorted(set(values)) and distinct[ranks].tolist() == values
    )
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_minimum(np.array(values, np.uint64), width).tolist() == expected


@thorough_settings
@given(some.lists(some.tuples(integer_lists, integer_lists), min_size=1, max_size=5))
def test_payloads_round_trip_values_and_row_offsets(rows):
    columns = [
        (
            np.array(sum(column, []), np.uint64),
            lengths_to_offsets(list(map(len, column))),
        )
        for column in zip(*rows)
    ]
    for (values, offsets), (decoded_values, decoded_offsets) in zip(
        columns, decode_payloads(encode_payloads(columns)), strict=True
    ):
        assert (
            decoded_values.view(np.uint64).tolist() == values.tolist()
            and decoded_offsets.tolist() == offsets.tolist()
        )
