import json
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldcraft.llm import jobs
from foldcraft.llm.packing import (
    LAYOUT_FILE,
    SequenceLayout,
    best_fit_decreasing,
    pack_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_raw_table, rows


def unpack_sequences(table, layout):
    """Validate position IDs and padding, and return a Counter of the stored (key, chunk index, token IDs) tuples."""
    ids, positions = (
        layout.matrix(table[name].combine_chunks())
        for name in ("input_ids", "position_ids")
    )
    chunks = Counter()
    for i, row in enumerate(
        table.select(["doc_ids", "pieces", "cu_seqlens", "n_tokens"]).to_pylist()
    ):
        assert row["cu_seqlens"][0] == 0 and row["cu_seqlens"][-1] == row["n_tokens"]
        assert (ids[i, row["n_tokens"] :] == layout.end_id).all()
        for key, chunk_index, (start, end) in zip(
            row["doc_ids"], row["pieces"], pairwise(row["cu_seqlens"]), strict=True
        ):
            assert positions[i, start:end].tolist() == list(range(end - start))
            chunks[key, chunk_index, tuple(ids[i, start:end].tolist())] += 1
    return chunks


def reference_chunks(keys, texts, tokenizer, layout):
    chunks = Counter()
    for key, text in zip(keys, texts, strict=True):
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            layout.end_id,
        ]
        starts = range(0, len(ids), layout.length)
        chunks.update(
            (key, chunk_index, tuple(ids[start : start + layout.length]))
            for chunk_index, start in enumerate(starts)
        )
    return chunks


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, lengths = case
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(sum(lengths[item] for item in items) for items in bins) == sorted(
        loads
    )
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))


def test_edge_case_rows_are_packed_losslessly(spark, vocabulary, library_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        "no key",
        *[generate_text(0, 10)] * 500,
    ]
    keys = [*range(len(EDGE_CASE_TEXTS) + 2), None, *[77] * 500]
    layout = SequenceLayout.of(vocabulary, 64)
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, keys), "pool", "piece", "ids"
    )
    table = pack_sequences(docs, vocabulary, layout, pool_bytes=20_000).toArrow()
    assert unpack_sequences(table, layout) == reference_chunks(
        keys, texts, library_tokenizer, layout
    )
    assert len(table.group_by(["pool", "sequence"]).aggregate([])) == len(table)
    assert pack_sequences(docs.limit(0), vocabulary, layout).collect() == []


@pytest.mark.parametrize("busy_key", [None, 7])
def test_skewed_key_is_distributed_evenly_across_pools(
    spark, vocabulary, library_tokenizer, busy_key
):
    texts = [generate_text(seed, 10) for seed in range(2000)] + [
        generate_text(0, 10)
    ] * 1001
    keys = [*range(2000), *[busy_key] * 1001]
    docs = create_documents_df(spark, texts, keys)
    layout = SequenceLayout.of(vocabulary, 128)
    single_partition, multi_partition = (
        pack_sequences(docs.repartition(n), vocabulary, layout, pool_bytes=20_000)
        .toArrow()
        .sort_by("pool")
        for n in (1, 3)
    )
    assert single_partition == multi_partition and unpack_sequences(
        single_partition, layout
    ) == reference_chunks(keys, texts, library_tokenizer, layout)
    tokens_per_pool = (
        single_partition.group_by("pool")
        .aggregate([("n_tokens", "sum")])["n_tokens_sum"]
        .to_numpy()
    )
    assert (
        len(tokens_per_pool) >= 8
        and tokens_per_pool.max() < 1.3 * tokens_per_pool.mean()
    )


def test_oversized_pool_is_packed_in_batches(spark, vocabulary):
    texts = ["a"] * 200 + [" a" * 150_000] * 30
    keys = [*range(200), *[-1] * 30]
    layout = SequenceLayout.of(vocabulary, 1 << 18)
    table = pack_sequences(
        create_documents_df(spark, texts, keys), vocabulary, layout, pool_bytes=2 << 20
    ).toArrow()
    assert table["n_tokens"].to_numpy().sum() == 200 * 2 + 30 * 150_001
    assert len(table.group_by(["pool", "sequence"]).aggregate([])) == len(table)


def test_results_are_independent_of_input_partitioning(spark, vocabulary):
    docs = create_documents_df(
        spark, [generate_text(seed, 5 + seed % 20) for seed in range(300)]
    )
    layout = SequenceLayout.of(vocabulary, 128)
    single_partition, multi_partition = (
        rows(pack_sequences(docs.repartition(n), vocabulary, layout, pool_bytes=5000))
        for n in (1, 3)
    )
    assert single_partition == multi_partition


def test_job_packs_entire_corpus_with_minimal_padding(
    spark, data_dir, tmp_path, library_tokenizer
):
    jobs.packed_sequences(spark, data_dir, str(tmp_path / "packed"))
    layout = SequenceLayout(
        **json.loads((tmp_path / "packed" / LAYOUT_FILE).read_text())
    )
    table = pq.read_table(tmp_path / "packed")
    docs = read_raw_table(data_dir, "documents")
    assert unpack_sequences(table, layout) == reference_chunks(
        docs.doc_id, docs.text, library_tokenizer, layout
    )
    assert table["n_tokens"].to_numpy().mean() > 0.99 * layout.length
