"""Test suffix array deduplication against a brute-force sliding-window lookup."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import queries
from marketlens.llm.arrays import MAX_BATCH_BYTES
from marketlens.llm.dedup.buckets import compute_range_widths
from marketlens.llm.dedup.quicksort import rank_strings
from marketlens.llm.dedup.repeats import (
    BUCKET_SUFFIXES,
    FAN_OUT,
    remove_repeated_spans,
    find_repeated_spans,
)
from marketlens.llm.dedup.suffixes import SuffixIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    load_sample_texts,
)
from tests.support import collect_sorted_rows


def reference_suffix_dedup(texts, width):
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                mask[start : start + width] = b"x" * width
        seen.update(windows)
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )
        rows.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", mask)],
                kept_bytes,
            )
        )
    return rows


@pytest.mark.parametrize(
    ("width", "buckets"), [(50, [300]), (17, [3000]), (50, [200, 3])]
)
def test_spans_are_exact_when_frequent_passages_fill_multiple_buckets(
    spark, width, buckets
):
    rng = random.Random(width)
    frequent_passage = generate_random_text(rng, 14)
    other_passages = [generate_random_text(rng, 40) for _ in range(5)]
    min_length_passage = "".join(rng.choices("0123456789", k=width))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_random_text(rng, 3)} {frequent_passage} {generate_random_text(rng, 3)}"
            for _ in range(300)
        ),
        *(
            passage[rng.randrange(99) :][: rng.randrange(199)]
            for passage in other_passages * 12
        ),
        *("".join(rng.choices("ab", [19, 1], k=120)) for _ in range(20)),
        *(unit * rng.randrange(120) for unit in ["a", "\0", "é", "ab ", "🙂"] * 4),
        f"<{min_length_passage}>",
        f"[{min_length_passage}]",
        f"({min_length_passage[:-1]})",
        min_length_passage[: width // 2],
        min_length_passage[width // 2 :],
    ]
    texts_by_id = dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    result_df = find_repeated_spans(
        documents(spark, texts_by_id.items()), width, *buckets
    )
    assert collect_sorted_rows(result_df) == reference_suffix_dedup(texts_by_id, width)


def test_shuffle_size_stays_stable_as_bucket_count_grows(large_dir):
    batches = (
        pq.read_table(f"{large_dir}/documents.parquet").slice(0, 3000).to_batches()
    )
    index = SuffixIndex(50)
    keys = sorted(pa.concat_batches(index.sample_keys(batches, 20))["key"].to_pylist())

    def measure_shuffle_bytes(n_buckets):
        widths = compute_range_widths(n_buckets, FAN_OUT)
        assert max(np.divide([n_buckets, *widths[:-1]], widths)) <= FAN_OUT
        splitters = keys[:: len(keys) * widths[0] // n_buckets]
        return sum(batch.nbytes for batch in index.deal(batches, splitters))

    # The last value is the bucket count for 100 TB, assuming one suffix per 18 bytes.
    baseline_size, *scaled_sizes = map(
        measure_shuffle_bytes, [154, 512, 143_000, 10**14 // 18 // BUCKET_SUFFIXES]
    )
    assert max(scaled_sizes) < 1.1 * baseline_size


def test_repeated_passages_job_matches_reference(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_suffix_dedup(
            load_sample_texts(small_dir), 50
        )
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, small_dir)) == expected


def test_span_removal_respects_utf8_boundaries_and_handles_very_long_text(spark):
    rng = random.Random(1)
    passage = generate_random_text(rng, 30)
    filler = rng.randbytes(MAX_BATCH_BYTES // 2 - 20).hex()
    rows = [
        (1, f"é{passage}é"),
        (2, f"ũ{passage}è!"),
        (3, passage),
        (3, passage),
        (4, None),
    ]
    input_df = documents(
        spark, [*rows, (5, ""), (6, f"{filler}{passage}."), (None, passage)]
    )
    deduplicated_df = remove_repeated_spans(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [rows[0], (2, "!"), (4, None), (5, ""), (6, f"{filler}.")]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=3), max_size=60
    )
)
def test_rank_strings_matches_builtin_sort(rows):
    strings = np.array(rows, np.uint8).reshape(-1, 3).repeat(7, axis=1)
    assert rank_strings(strings).tolist() == [sorted(rows).index(row) for row in rows]
