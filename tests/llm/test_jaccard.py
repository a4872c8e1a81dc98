import random
import string
from itertools import combinations, pairwise

import duckdb
import pyarrow as pa
import pytest

from foldcraft import llm
from foldcraft.llm import incidence, jaccard, jobs
from foldcraft.llm.components import connected_components
from foldcraft.plans import get_job_sql
from foldcraft.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_table, rows

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts, shingle_size, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").translate(LOWER_CASE))
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    roots = find_component_roots(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), roots[i], sum(i in edge for edge in edges))
        for i in range(len(texts))
    ]


def make_near_duplicate_corpus():
    rng = random.Random(0)
    template = generate_text(1, 120).split()
    shared_prefix = generate_text(2, 60)
    long_doc = generate_text(3, 400).split()

    def make_variant(n_edits):
        words = list(template)
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = rng.choice(["x", "y", f"z{rng.random()}"])
        return " ".join(words)

    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("One TWO", "one\ttwo ", "one two three", "É", "é"),
        *(make_variant(rng.randint(0, 4)) for _ in range(150)),
        *(
            f"{shared_prefix} {generate_text(100 + seed, seed % 25)}"
            for seed in range(100)
        ),
        *(" ".join(long_doc[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(f"n{i}" for i in range(n_words)) for n_words in (83, 84, 104, 130)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "small_blocks"), [(5, 80, False), (5, 80, True), (2, 55, True)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, small_blocks
):
    if small_blocks:
        monkeypatch.setattr(incidence, "ONE_DOCUMENT_IN", 2)
        monkeypatch.setattr(incidence, "MAX_COMMON_SHINGLES", 130)
        monkeypatch.setattr(incidence, "ENTRIES_PER_BLOCK", 1000)
        monkeypatch.setattr(jaccard, "ROWS_PER_BLOCK", 16)
    texts = make_near_duplicate_corpus()
    actual = jaccard.jaccard_groups(
        create_documents_df(spark, texts), width=width, percent=percent
    )
    assert rows(actual) == brute_force_clusters(texts, width, percent)


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "ROWS_PER_BLOCK", 8)
    texts = make_near_duplicate_corpus()
    original_links = jaccard._links
    link_counts = []

    def spy_links(*args):
        links_df = original_links(*args)
        link_counts.append(sum(row.n_links for row in links_df.collect()))
        return links_df

    monkeypatch.setattr(jaccard, "_links", spy_links)
    expected = brute_force_clusters(texts, 5, 70)
    actual = jaccard.jaccard_groups(
        create_documents_df(spark, texts), percent=70, count_links=False
    )
    assert rows(actual) == [row[:3] for row in expected]
    assert (
        len(link_counts) == 2 and sum(link_counts) < sum(row[3] for row in expected) / 3
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 100)
    texts = [text, text + " more", text, "own", "own", "other", None, None, text]
    keys = [5, 3, 9, 7, 7, 7, 1, 2, None]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, keys), "component_id", "_copy", "key", "row"
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated.select("doc_id", "text")) == [
        (None, text),
        (1, None),
        (2, None),
        (3, text + " more"),
        (7, "own"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.jaccard_groups(create_documents_df(spark, [])).collect() == []


def test_connected_components_labels_chains_and_stars_with_min_node(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
        (200, 100),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(create_small_df(spark, edges, "a bigint, b bigint"))
    assert rows(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_job_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(get_job_sql(llm, "near_duplicate_groups")))
    assert_same_table(jobs.near_duplicate_groups(spark, data_dir).toArrow(), expected)
