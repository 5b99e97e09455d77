"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bidtrail.llm import jaccard, jobs
from bidtrail.llm.arrays import counts_to_offsets
from bidtrail.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from bidtrail.llm.minhash import SimilarityConfig, intersection_sizes
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    read_supplied_rows,
    table,
)


def ngrams(text):
    words = (text or "").lower().encode().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(docs):
    """Yield each row's document ID, cluster ID and degree in the similarity graph."""
    ngram_sets = [ngrams(text) for _, text in docs]
    inverted_index = defaultdict(list)
    for row, row_ngrams in enumerate(ngram_sets):
        for ngram in row_ngrams:
            inverted_index[ngram].append(row)
    adjacency = []
    for row, row_ngrams in enumerate(ngram_sets):
        overlap_counts = Counter(
            other
            for ngram in row_ngrams
            for other in inverted_index[ngram]
            if other != row
        )
        adjacency.append(
            {
                other
                for other, n in overlap_counts.items()
                if 5 * n >= 4 * (len(row_ngrams) + len(ngram_sets[other]) - n)
            }
        )
    for row, (doc_id, _) in enumerate(docs):
        members, frontier = set(), {row}
        while frontier:
            members |= frontier
            frontier = (
                set().union(*(adjacency[member] for member in frontier)) - members
            )
        yield doc_id, min(
            {docs[member][0] for member in members} - {None}, default=None
        ), len(adjacency[row])


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a corpus with a large sparse cluster, a chain, a shared passage, pairs straddling the threshold and edge cases."""
    rng = random.Random(1)
    base = generate_text(1, 150)
    passage = generate_text(2, 80)
    unique_words = [f"w{i}" for i in range(104)]
    chain = [generate_text(3, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    texts = [
        *[apply_random_edits(base, rng, rng.randrange(5)) for _ in range(150)],
        *[f"{passage} {generate_text(100 + n, 3 + n)}" for n in range(60)],
        *chain,
        *[" ".join(unique_words[:n]) for n in (104, 84, 67)],
        *["Two words", "two\nWORDS ", "two words more"],
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, base),
        (None, "no id at all"),
        (-1, base),
        (-1, base),
        (5, "an id used twice"),
    ]


@pytest.mark.parametrize("block_size", [256, 7])
def test_clusters_and_degrees_match_brute_force(spark, block_size):
    docs = make_near_duplicate_corpus()
    docs_df = table(spark, TEXTS_SCHEMA, docs, "id fingerprint row class_id")
    assert_same_rows(
        cluster_near_duplicates(docs_df, block_size=block_size),
        brute_force_clusters(docs),
    )


@pytest.mark.parametrize(("block_size", "broadcast_limit"), [(256, 1000), (7, 0)])
def test_keeps_one_unchanged_row_per_cluster(
    spark, configure, monkeypatch, block_size, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(jaccard, "_MAX_BROADCAST_IDENTITIES", broadcast_limit)
    docs = make_near_duplicate_corpus()
    representatives = {
        doc
        for doc, (doc_id, cluster_id, _) in zip(docs, brute_force_clusters(docs))
        if doc_id == cluster_id
    }
    deduplicated_df = drop_near_duplicates(
        table(spark, TEXTS_SCHEMA, docs, "id row"), block_size=block_size
    )
    assert deduplicated_df.columns == ["doc_id", "text", "id", "row", "a.b"]
    assert_same_rows(
        deduplicated_df, [(*doc, "extra", "extra", "extra") for doc in representatives]
    )


@pytest.fixture
def tiled(monkeypatch):
    """Spy on ``_partner_blocks``. After a join, the list holds one DataFrame of the nodes sent for tiled comparison."""
    captured_dfs = []
    partner_blocks = jaccard._partner_blocks
    monkeypatch.setattr(
        jaccard,
        "_partner_blocks",
        lambda *args: captured_dfs.append(partner_blocks(*args)) or captured_dfs[0],
    )
    return captured_dfs


def test_counts_close_duplicates_without_pairwise_comparison(spark, tiled):
    docs = [
        (doc_id, f"{generate_text(1, 100)} copy{doc_id % 1500}")
        for doc_id in range(2000)
    ]
    assert_same_rows(
        cluster_near_duplicates(table(spark, TEXTS_SCHEMA, docs)),
        [(doc_id, 0, 1999) for doc_id in range(2000)],
    )
    assert tiled[0].isEmpty()


def test_counts_duplicates_with_scattered_edits_via_consensus(spark, tiled):
    rng = random.Random(3)
    docs = [
        (doc_id, apply_random_edits(generate_text(1, 130), rng, 1))
        for doc_id in range(300)
    ]
    assert_same_rows(
        cluster_near_duplicates(table(spark, TEXTS_SCHEMA, docs), block_size=7),
        brute_force_clusters(docs),
    )
    assert tiled[0].isEmpty()


def test_drops_duplicates_linked_only_via_original_without_pairwise_comparison(
    spark, tiled
):
    rng = random.Random(4)
    original = generate_text(1, 130)
    docs = [
        *((doc_id, apply_random_edits(original, rng, 2)) for doc_id in range(300)),
        (300, original),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, TEXTS_SCHEMA, docs),
        SimilarityConfig(recall=1 - 1e-12),
        block_size=7,
    )
    assert_same_rows(deduplicated_df, docs[:1])
    assert tiled[0].isEmpty()


def test_empty_table_has_no_clusters(spark):
    assert cluster_near_duplicates(table(spark, TEXTS_SCHEMA, [])).collect() == []


def test_job_matches_brute_force(spark, sample):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_supplied_rows(sample, "documents")
    ]
    assert_same_rows(jobs.near_duplicates(spark, sample), brute_force_clusters(docs))


@pytest.mark.parametrize("recall", [0.5, 0.9, 0.9999])
def test_lsh_banding_meets_target_recall_at_threshold(recall):
    config = SimilarityConfig(recall=recall)
    bands, rows = config.banding()
    expected_recall = 1 - (1 - 0.8**rows) ** bands
    assert bands * rows <= 128 and expected_recall >= recall
    texts = [
        " ".join(f"w{pair}.{n}" for n in range(length))
        for pair in range(2000)
        for length in (54, 44)
    ]
    hashes = np.array(config.band_hashes(pa.array(texts)).to_pylist())
    measured_recall = (hashes[::2] == hashes[1::2]).any(axis=1).mean()
    assert measured_recall >= expected_recall - 4 * np.sqrt(
        expected_recall * (1 - expected_recall) / 2000
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.1, max_hashes=8)


def test_intersections_are_exact_for_common_and_rare_values():
    rng = random.Random(2)
    sets = [
        set(rng.sample(range(30), 20) + rng.sample(range(30, 4000), rng.randrange(60)))
        for _ in range(120)
    ]
    sizes = intersection_sizes(
        np.concatenate([list(values) for values in sets]),
        counts_to_offsets([len(values) for values in sets]),
    )
    assert all(
        sizes[i, j] == len(sets[i] & sets[j])
        for i in range(120)
        for j in range(120)
        if i != j
    )
