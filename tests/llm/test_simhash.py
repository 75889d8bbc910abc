import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from propensity.llm import jobs, simhash
from propensity.llm.components import connected_components
from propensity.sources.tables import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    collect_multiset,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)
from tests.support import sample_folder

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_roots(fingerprints, radius=4):
    """Map each fingerprint to its component's minimum, linking pairs within Hamming distance ``radius``."""
    roots = {}
    for root in sorted(set(fingerprints)):
        queue = [] if root in roots else [root]
        roots.setdefault(root, root)
        for fingerprint in queue:
            for other in set(fingerprints) - set(roots):
                if ((fingerprint ^ other) & ALL_BITS).bit_count() <= radius:
                    roots[other] = root
                    queue.append(other)
    return roots


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_component_roots([fingerprint for _, fingerprint in fingerprints])
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            id_
            for id_, other in fingerprints
            if roots[other] == roots[fingerprint] and id_ is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_shingle_hash_matches_spark_xxhash64(spark):
    [signed_hash] = spark.range(1).select(xxhash64(lit("É ab c"))).first()
    assert simhash.fingerprint("É\tAB \n c ".encode()) == signed_hash & ALL_BITS


@pytest.mark.parametrize("count", [0, 10**8, 10**11])
def test_near_duplicates_share_bucket_at_any_corpus_size(count):
    rng = random.Random(1)
    masks = simhash.bucket_masks(count, 4)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_popcount_pruning_skips_tiles_without_missing_pairs():
    rng = np.random.default_rng(2)
    fingerprints = np.packbits(
        rng.random((3000, 64)) < rng.random((3000, 1)), axis=1
    ).view("u8")[:, 0]
    fingerprints = fingerprints[np.argsort(np.bitwise_count(fingerprints))]
    tiles = list(simhash.find_pairs_within_radius(fingerprints, fingerprints.copy(), 4))
    assert len(tiles) < (3000 / simhash.TILE) ** 2 / 3
    pairs = sorted(
        pair
        for row_indices, col_indices in tiles
        for pair in zip(row_indices, col_indices)
    )
    assert pairs == list(
        zip(*np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4))
    )


@pytest.mark.parametrize("panel", [16, simhash.BLOCK_SIZE])
def test_dense_cluster_components_are_exact_for_any_block_size(spark, panel):
    rng = random.Random(3)
    fingerprints = {rng.getrandbits(64) - 2**63 for _ in range(300)}
    for centre in sorted(fingerprints)[::100]:
        for _ in range(200):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(40), rng.randint(1, 7)))
            )
    fingerprints_df = create_dataframe(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    components_df = connected_components(
        simhash.find_near_duplicate_edges(fingerprints_df, 4, panel)
    )
    roots = reference_component_roots(fingerprints)
    assert dict(components_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(node, node + 1) for node in range(40)]
    star = [(2000, leaf) for leaf in range(1000, 2000)] * 2
    edges_df = create_dataframe(
        spark, [*chain, *star, (7, 7), (5000, 5000)], "node long, other long"
    )
    expected = [(n, 0) for n in range(1, 41)] + [(n, 1000) for n in range(1001, 2001)]
    assert collect_multiset(connected_components(edges_df)) == Counter(expected)


def test_groups_and_deduplicates_edge_case_rows(spark):
    base_text = generate_text(30, 2000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, base_text),
        (31, base_text.upper()),
        (32, base_text + "more"),
        (33, base_text),
    ]
    expected = list(reference_duplicate_groups(rows))
    documents_df = with_colliding_columns(make_documents_df(spark, rows))
    actual = simhash.near_duplicate_groups(documents_df).collect()
    assert Counter(
        (doc_id, fingerprint & ALL_BITS, canonical_id)
        for doc_id, fingerprint, canonical_id in actual
    ) == Counter(expected)

    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    canonical_docs = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, canonical_id in expected
        if doc_id == canonical_id
    }
    assert collect_multiset(deduplicated_df.select("doc_id")) == Counter(
        (doc_id,) for doc_id, _ in canonical_docs
    )
    assert_colliding_columns_preserved(deduplicated_df)


def test_deduplication_shuffles_each_join_side_once(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    simhash.drop_near_duplicates(
        make_documents_df(spark, [(1, "a"), (2, "b")])
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark):
    data_dir = sample_folder("sf0.001")
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    groups = reference_duplicate_groups(zip(documents["doc_id"], documents["text"]))
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in groups
    )
    assert collect_multiset(jobs.near_duplicates(spark, data_dir)) == expected
