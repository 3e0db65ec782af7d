"""Prefix-table BPE token ids match tiktoken, including after appends and edits, and decode losslessly."""

import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.bpe import (
    SPLIT_PATTERN,
    PrefixTable,
    Vocabulary,
    decode_ids,
    encode_texts,
    splice_ids,
)
from tallyloom.llm.queries import token_round_trip
from tests.llm.corpora import (
    collect_multiset,
    collect_by_doc_id,
    corpus,
    make_numbered_corpus,
    generate_text,
    stored,
)

TEXT_FRAGMENTS = [*" \n\t\x1c\x85\u00a0\u180e'é語🙂-\0", "  ", "'s", "ll", "the", "12"]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
REPETITIVE_TEXTS = st.lists(
    st.sampled_from(["a", "aaaa", "the", "ing", "-" * 40, "é", "b"]), max_size=90
).map("".join)
fast_settings = settings(deadline=None, database=None, max_examples=200)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def build_reference_encoder(vocabulary, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_reference_encoder(vocabulary)


@pytest.fixture(scope="module")
def unsplit_ids(vocabulary):
    return build_reference_encoder(vocabulary, r"(?s).+")


@fast_settings
@given(text=EDGE_CASE_TEXTS | st.text(st.characters(max_codepoint=0x7FF)))
def test_encode_matches_tiktoken(vocabulary, expected_ids, text):
    assert vocabulary.encode(text).tolist() == expected_ids(text)


@fast_settings
@given(
    texts=st.lists(
        EDGE_CASE_TEXTS | REPETITIVE_TEXTS | st.text(st.characters(max_codepoint=0xFF)),
        max_size=6,
    )
)
def test_batched_texts_are_encoded_independently(vocabulary, expected_ids, texts):
    assert vocabulary.encode_many(pa.array(texts * 2, pa.string())).to_pylist() == list(
        map(expected_ids, texts * 2)
    )


@fast_settings
@given(first=REPETITIVE_TEXTS, second=REPETITIVE_TEXTS)
def test_append_matches_tiktoken_and_preserves_prefix_encoding(
    vocabulary, unsplit_ids, first, second
):
    table = PrefixTable(vocabulary, first.encode())
    table.append(second.encode())
    assert (table.ids(), table.ids(len(first.encode()))) == (
        unsplit_ids(first + second),
        unsplit_ids(first),
    )


@fast_settings
@given(
    head=REPETITIVE_TEXTS,
    old=REPETITIVE_TEXTS,
    new=REPETITIVE_TEXTS,
    tail=REPETITIVE_TEXTS,
)
def test_replace_matches_tiktoken(vocabulary, unsplit_ids, head, old, new, tail):
    table = PrefixTable(vocabulary, (head + old + tail * 4).encode())
    table.replace(len(head.encode()), len((head + old).encode()), new.encode())
    assert table.ids() == unsplit_ids(head + new + tail * 4)


@fast_settings
@given(
    head=EDGE_CASE_TEXTS, old=EDGE_CASE_TEXTS, new=EDGE_CASE_TEXTS, tail=EDGE_CASE_TEXTS
)
def test_splice_matches_tiktoken(vocabulary, expected_ids, head, old, new, tail):
    spliced = vocabulary.splice(
        expected_ids(head + old + tail), len(head), len(head + old), new
    )
    assert spliced == expected_ids(head + new + tail)


def test_handles_arbitrary_rank_order_and_unreachable_tokens():
    rng = random.Random(0)
    for _ in range(30):
        tokens = dict.fromkeys(
            bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(14)
        )
        byte_tokens = [bytes([value]) for value in range(256)]
        random_vocabulary = Vocabulary(
            {token: rank for rank, token in enumerate([*byte_tokens, *tokens])}
        )
        text = " ".join(
            "".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(40)
        )
        assert random_vocabulary.encode(text).tolist() == build_reference_encoder(
            random_vocabulary
        )(text)


def test_edge_case_texts_round_trip(spark, vocabulary, expected_ids):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "same",
        "same",
        "a" * 20_001,
        " " * 300 + "x",
        generate_text(random.Random(1), 200_000),
    ]
    rows = sorted(
        decode_ids(
            encode_texts(make_numbered_corpus(spark, texts), vocabulary), vocabulary
        ).collect()
    )
    assert [row.ids for row in rows] == [expected_ids(text or "") for text in texts]
    assert [bytes(row.decoded) for row in rows] == [
        (text or "").encode() for text in texts
    ]


def test_unknown_ids_decode_to_the_replacement_character(spark, vocabulary):
    ids_df = corpus(
        spark,
        [(0, None), (1, [vocabulary.ranks[b"a"], None, -5, 10**9])],
        "doc_id long, ids array<int>",
    )
    assert collect_by_doc_id(decode_ids(ids_df, vocabulary), "decoded") == {
        0: b"",
        1: "a���".encode(),
    }


def test_splice_ids_applies_edits_per_row(spark, vocabulary, expected_ids):
    ids = expected_ids("call me at noon")
    rows = [
        (0, ids, 5, 7, "them"),
        (1, ids, 99, 99, "time"),
        (2, ids, None, 3, "x"),
        (3, None, 0, 0, "x"),
    ]
    edits_df = corpus(
        spark, rows, "doc_id long, ids array<int>, start int, end int, new string"
    )
    expected = {
        0: expected_ids("call them at noon"),
        1: expected_ids("call me at noontime"),
        2: ids,
        3: None,
    }
    assert (
        collect_by_doc_id(
            splice_ids(edits_df, vocabulary, "start", "end", "new"), "ids"
        )
        == expected
    )


def test_token_round_trip_query_matches_tiktoken(spark, data_dir, expected_ids):
    expected = Counter()
    for doc_id, text in stored(data_dir, "documents", "doc_id", "text"):
        ids = expected_ids(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected[
            doc_id,
            len(ids),
            *[hashlib.sha256(payload).hexdigest() for payload in payloads],
        ] += 1
    assert collect_multiset(token_round_trip(spark, data_dir)) == expected
