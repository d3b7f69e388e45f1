"""Tests for byte-level BPE and incremental token counts, using tiktoken as the reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import bpe, queries, token_counts
from playmart.llm.merges import RankQueue, apply_bpe_merges
from playmart.llm.personal_data import find_personal_data
from playmart.llm.pretokens import character_classes
from playmart.llm.texts import Texts
from tests.llm.corpus import documents, prose, sha256, stored
from tests.support import make_df, collect_sorted_rows

FRAGMENTS = [*"'' \n\t  \x1c\x85strevmld1²é中😀.!́", "  ", "the", "'ll", "'re"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
EDITS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT, replacement: STRING>>"


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.Codec(ranks, character_classes())


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 300_000), st.integers(0, 5))))
def test_rank_queue_pops_by_rank_then_position(entries):
    queue = RankQueue(300_001)
    for entry in entries:
        queue.push(*entry)
    assert [queue.pop() for _ in entries] == sorted(entries) and not queue.top


def test_bpe_merge_can_create_lower_rank_pair():
    ranks = {b"a": 0, b"b": 1, b"aba": 2, b"ab": 3}
    assert apply_bpe_merges(b"abab", ranks, RankQueue(4)) == [2, 1]


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_batch_encoding_matches_tiktoken_and_round_trips(codec, library_encoder, texts):
    ids = codec.encode(Texts(pa.array(texts)))
    assert ids.to_pylist() == [library_encoder(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_for_all_character_classes(codec, library_encoder):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 101),
    ]
    texts = [f"a{c}'s {c}1  {c}" for c in map(chr, code_points)]
    assert codec.encode(Texts(pa.array(texts))).to_pylist() == list(
        map(library_encoder, texts)
    )


def test_very_long_pretokens_take_linear_time(codec, library_encoder):
    letters = "".join(random.Random(1).choices("etaoinsh", k=300_000))
    texts = [letters, "=" * 300_000, letters[:8000], " " * 8000]
    ids = codec.encode(Texts(pa.array(texts)))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]
    assert ids.to_pylist()[2:] == [library_encoder(text) for text in texts[2:]]


def test_invalid_utf8_round_trips_and_unknown_ids_raise(codec):
    invalid_utf8 = pa.array([b"\x80 a\xff\xc3", b"\xa0 \xe2\x80", b"\xf7\xbf\xbf\xbf"])
    assert (
        codec.decode(codec.encode(Texts(invalid_utf8))).to_pylist()
        == invalid_utf8.to_pylist()
    )
    with pytest.raises((ValueError, IndexError)):
        codec.decode(pa.array([[1, 99_999]]))


def test_round_trip_query_matches_tiktoken(spark, mixed_dir, library_encoder):
    def build_expected_row(doc_id, text):
        ids = library_encoder(text or "")
        return doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text or "")

    rows = stored(mixed_dir, "documents", "doc_id", "text")
    actual = collect_sorted_rows(queries.token_round_trip(spark, mixed_dir))
    assert Counter(actual) == Counter(build_expected_row(*row) for row in rows)


def test_token_ids_decode_without_source_text(spark, ranks):
    encoded_df = bpe.encode(
        documents(spark, [(1, "héllo world"), (2, None)]), ranks
    ).drop("text")
    tokens_df = encoded_df.union(
        make_df(spark, "doc_id BIGINT, token_ids ARRAY<INT>", [(3, None)])
    )
    decoded = collect_sorted_rows(bpe.decode(tokens_df, ranks), "doc_id", "decoded")
    assert decoded == [(1, "héllo world".encode()), (2, b""), (3, b"")]


@settings(max_examples=700, deadline=None)
@given(text=TEXTS, data=st.data())
def test_counts_stay_exact_over_successive_edits(codec, library_encoder, text, data):
    (leaves,) = token_counts.build_leaves(codec, Texts(pa.array([text])))
    replacements = st.lists(st.sampled_from(FRAGMENTS), max_size=3).map("".join)
    for _ in range(3):
        bounds = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=6)))
        edits = [
            (*span, data.draw(replacements))
            for span in zip(bounds[::2], bounds[1::2], strict=False)
        ]
        expected = text
        for start, end, replacement in reversed(edits):
            expected = expected[:start] + replacement + expected[end:]
        text, tree, n_tokens, _, _ = token_counts.recount_tokens(
            codec, text, leaves, edits
        )
        leaves = np.frombuffer(tree, np.int32).reshape(-1, 2)
        assert (text, n_tokens) == (expected, len(library_encoder(expected)))
        assert leaves[:, 0].sum() == len(text)


def test_edits_to_persisted_trees_reencode_incrementally(
    spark, ranks, library_encoder, out
):
    long_text = prose(20_000, 1)
    cases = [
        (
            long_text,
            [(50_000, 50_003, " new words ")],
            long_text[:50_000] + " new words " + long_text[50_003:],
        ),
        (None, [(0, 0, "from nothing")], "from nothing"),
        ("keep all", None, "keep all"),
        ("drop all", [(-5, 99, None)], ""),
        (
            "a b c d",
            [(2, 6, "Y"), (0, 3, "X"), None, (None, 1, "?"), (7, 2, "!")],
            "XYd!",
        ),
    ]
    rows = [(doc_id, text, edits) for doc_id, (text, edits, _) in enumerate(cases)]
    docs_df = make_df(spark, f"doc_id BIGINT, text STRING, edits {EDITS_SCHEMA}", rows)
    token_counts.count_tokens(docs_df, ranks).write.parquet(out)
    edited_df = token_counts.apply_edits(spark.read.parquet(out), ranks)
    actual = collect_sorted_rows(edited_df, "doc_id", "text", "n_tokens", "n_reencoded")
    assert [row[1:3] for row in actual] == [
        (expected, len(library_encoder(expected))) for *_, expected in cases
    ]
    assert actual[0][3] < 60


def test_redaction_token_counts_match_full_recount(spark, mixed_dir, library_encoder):
    redacted_df = find_personal_data(queries.read_table(spark, mixed_dir, "documents"))
    expected = [
        (doc_id, len(library_encoder(before or "")), len(library_encoder(after or "")))
        for doc_id, before, after in collect_sorted_rows(
            redacted_df, "doc_id", "text", "redacted_text"
        )
    ]
    counts_df = queries.redaction_token_counts(spark, mixed_dir)
    actual = collect_sorted_rows(
        counts_df, "doc_id", "n_tokens", "n_tokens_redacted", "n_edits"
    )
    assert Counter(row[:3] for row in actual) == Counter(expected) and any(
        row[3] for row in actual
    )
