"""Tests for the disk-backed queue and external induced sorting against in-memory sorting."""

import random
import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from playmart.llm import disk_queue, suffix_sorting
from playmart.llm.disk_queue import Disk, DiskQueue
from playmart.llm.induction import LONGEST, range_minima
from playmart.llm.repeats import SizeLimits
from playmart.llm.suffix_sorting import SuffixSorter
from tests.llm.corpus import prose

PHRASES = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=12).map(bytes)
REPETITIVE_TEXTS = st.lists(st.tuples(PHRASES, st.integers(1, 14)), max_size=4).map(
    lambda runs: b"".join(phrase * count for phrase, count in runs)
)


def iter_record_batches(texts, batch_size):
    for start in range(0, len(texts), batch_size):
        yield pa.record_batch(
            {"text": pa.array(texts[start : start + batch_size], pa.binary())}
        )


def assert_suffixes_sorted(texts, depth, spill_dir, batch_bytes, **options):
    expected, offset = {}, 0
    for text in texts:
        expected |= {offset + i: text[i : i + depth] for i in range(len(text))}
        offset += len(text) + 1
    with Disk(str(spill_dir), batch_bytes) as disk:
        batches = list(
            SuffixSorter(
                disk, iter_record_batches(texts, 3), depth, **options
            ).suffixes()
        )
    positions, lcp = (
        [n for batch in batches for n in batch[i].tolist()] for i in (0, 1)
    )
    assert sorted(positions) == list(expected)
    suffixes = [expected[position] for position in positions]
    assert suffixes == sorted(suffixes, reverse=True)
    assert lcp == [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]


def test_range_minima_match_brute_force():
    values = np.random.default_rng(1).integers(200, size=37).astype(np.uint16)
    starts, ends = np.divmod(np.arange(38 * 38), 38)
    expected = [
        min(values[start:end], default=LONGEST) for start, end in zip(starts, ends)
    ]
    assert range_minima(values, starts, ends).tolist() == expected


def test_disk_queue_pops_in_order_with_interleaved_pushes_and_cleans_up(tmp_path):
    rng = np.random.default_rng(2)
    pushed = []
    popped = []
    with Disk(str(tmp_path), 800) as disk:
        queue = DiskQueue(disk)
        for _ in range(80):
            pushed.append(rng.integers(3000, size=100))
            queue.push(key=pushed[-1])
        assert any(path.is_file() for path in tmp_path.rglob("*"))
        for batch in queue:
            popped += batch["key"].to_pylist()
            if len(pushed) < 120:
                pushed.append(popped[-1] + rng.integers(500, size=30))
                queue.push(key=pushed[-1])
    assert popped == sorted(np.concatenate(pushed)) and not list(tmp_path.iterdir())


@settings(deadline=None, phases=[Phase.generate])
@given(
    st.lists(REPETITIVE_TEXTS, max_size=5),
    st.sampled_from([1, 5, 40, 200, 1000]),
    st.sampled_from([600, 1 << 20]),
)
def test_builds_suffix_and_lcp_arrays_for_repetitive_texts(
    tmp_path_factory, texts, depth, batch_bytes
):
    texts += [text[1:] for text in texts[:2]]
    assert_suffixes_sorted(texts, depth, tmp_path_factory.mktemp("queues"), batch_bytes)


@pytest.mark.parametrize("factor", [8, 0.1])
def test_sorts_near_duplicate_texts_at_any_recursion_depth(
    tmp_path, monkeypatch, factor
):
    monkeypatch.setattr(suffix_sorting, "_DIRECT_SORT_FACTOR", factor)
    rng = random.Random(3)
    texts = [prose(150, i).encode() for i in range(6)]
    for text in texts * 3:
        edit_pos = rng.randrange(len(text))
        texts.append(text[:edit_pos] + b"#" + text[edit_pos + rng.randrange(3) :])
    fibonacci = [b"a", b"ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    assert_suffixes_sorted(
        [*texts, *fibonacci, texts[0][:70] * 12, b"z" * 700], 200, tmp_path, 20_000
    )


@settings(deadline=None, phases=[Phase.generate])
@given(
    st.lists(REPETITIVE_TEXTS, max_size=5), st.sampled_from([1, 5, 40, 200, LONGEST])
)
def test_in_memory_path_produces_same_suffix_array(tmp_path_factory, texts, depth):
    texts += [text[1:] for text in texts[:2]]
    assert_suffixes_sorted(
        texts, depth, tmp_path_factory.mktemp("queues"), 1 << 20, resident=1 << 20
    )


@pytest.mark.parametrize("batch_bytes", [600, 1 << 20])
@pytest.mark.parametrize("resident", [0, 1 << 20])
def test_computes_longest_repeat_at_each_byte_offset(tmp_path, batch_bytes, resident):
    text = prose(120, 1).encode()
    texts = [
        b"",
        text,
        text[:300] + b"#" + text[300:],
        b"",
        bytes(range(256)) * 2,
        b"z" * 230,
    ]
    suffixes = [text[i : i + 200] for text in texts for i in range(len(text))]
    max_lcp = dict.fromkeys(suffixes, 0)
    for pair in pairwise(sorted(suffixes)):
        max_lcp |= {
            suffix: max(max_lcp[suffix], len(commonprefix(pair))) for suffix in pair
        }
    with Disk(str(tmp_path), batch_bytes) as disk:
        sorter = SuffixSorter(disk, iter_record_batches(texts, 2), 200, resident)
        actual = [repeat_lengths for _, repeat_lengths in sorter.repeats()]
    assert np.concatenate(actual).tolist() == [max_lcp[suffix] for suffix in suffixes]


def test_bucket_queue_preserves_insertion_order_and_deletes_spill_files(tmp_path):
    keys = np.sort(np.random.default_rng(4).integers(5, size=(60, 50)))
    with Disk(str(tmp_path), 800) as disk:
        queue = disk_queue.BucketQueue(disk)
        for batch_index, batch_keys in enumerate(keys):
            queue.push(batch_keys, number=50 * batch_index + np.arange(50))
        assert any(path.is_file() for path in tmp_path.rglob("*"))
        for key in range(5):
            popped = [
                number
                for rows in queue.pop(key)
                for number in rows["number"].to_pylist()
            ]
            assert popped == np.flatnonzero(keys == key).tolist() and key not in queue
        assert not any(path.is_file() for path in tmp_path.rglob("*"))


def test_queues_sort_fewer_than_five_tuples_per_input_byte(tmp_path, monkeypatch):
    texts = [prose(1500, i // 2).encode() for i in range(12)]
    batch_sizes = []

    def sort_spy(batches, sort=disk_queue._sorted):
        batch_sizes.extend(map(len, batches))
        return sort(batches)

    monkeypatch.setattr(disk_queue, "_sorted", sort_spy)
    with Disk(str(tmp_path), 200_000) as disk:
        list(SuffixSorter(disk, iter_record_batches(texts, 3), 200).repeats())
    assert sum(batch_sizes) < 5 * sum(map(len, texts))


def test_long_runs_do_not_require_one_queue_pop_per_byte(tmp_path, monkeypatch):
    popped = []

    def pop_spy(queue, key, pop=disk_queue.BucketQueue.pop):
        popped.append(key)
        return pop(queue, key)

    monkeypatch.setattr(disk_queue.BucketQueue, "pop", pop_spy)
    texts = [
        delimiter + b"-" * length + delimiter
        for length in (90, 4000)
        for delimiter in (b"", b" ", b"x")
    ]
    assert_suffixes_sorted(texts, 200, tmp_path, 1 << 20)
    assert popped.count(ord("-")) < 20


def test_default_size_shard_does_not_spill_to_disk(tmp_path):
    limits = SizeLimits()
    text = prose(600, 1).encode()
    texts = [b"%d %b" % (i, text) for i in range(limits.shard // len(text))]
    with Disk(str(tmp_path), limits.batch) as disk:
        batches = list(
            SuffixSorter(
                disk, iter_record_batches(texts, 64), 200, limits.resident
            ).repeats()
        )
        assert not list(tmp_path.iterdir())
    assert sum(len(repeat_lengths) for _, repeat_lengths in batches) == sum(
        map(len, texts)
    )


def test_peak_memory_stays_bounded_as_shard_grows(tmp_path):
    def measure_peak_bytes(num_texts: int) -> int:
        batches = (
            next(iter_record_batches([prose(1500, i // 2).encode()], 1))
            for i in range(num_texts)
        )
        arrow_baseline = pa.total_allocated_bytes()
        arrow_peak = 0
        tracemalloc.start()
        with Disk(str(tmp_path), 200_000) as disk:
            for _ in SuffixSorter(disk, batches, 200).suffixes():
                arrow_peak = max(
                    arrow_peak, pa.total_allocated_bytes() - arrow_baseline
                )
        python_peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return python_peak + arrow_peak

    assert measure_peak_bytes(48) < 2 * measure_peak_bytes(6)


def test_rejects_text_exceeding_max_length(tmp_path):
    with Disk(str(tmp_path), 1 << 20) as disk, pytest.raises(
        ValueError, match="exceed"
    ):
        SuffixSorter(disk, iter_record_batches([bytes(70_000)], 1), 200)
