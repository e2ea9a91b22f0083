"""Test source mixing: target allocation, block scheduling and the sampled words."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyloom.llm import jobs, mixing
from tallyloom.llm.mixing import (
    Schedule,
    mix_sources,
    permute_indices,
    allocate_source_targets,
)
from tallyloom.session import clone_session
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    read_corpus_rows,
    with_conflicting_columns,
)

# Each word encodes its source, document ID and position. Half of the documents come from one source.
SOURCES = ("hot", "a", "hot", "b", "hot", None)
TAGGED_WORD_ROWS = [
    (
        doc_id,
        " \n".join(
            f"{SOURCES[doc_id % 6]}.{doc_id}.{pos}" for pos in range(doc_id % 37)
        ),
        SOURCES[doc_id % 6],
    )
    for doc_id in range(300)
]


def expected_capped_targets(sizes: list[int]) -> list[float]:
    """Allocate a 150% budget with weights 3, 1, 2, redistributing any excess until no source exceeds two epochs."""
    weights, capped = [(3, 1, 2)[i % 3] for i in range(len(sizes))], set()
    while True:
        remaining = 1.5 * sum(sizes) - sum(2 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        targets = [
            2 * size if i in capped else remaining * weights[i] / uncapped_weight
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {
                source
                for source, size in enumerate(sizes)
                if targets[source] > 2 * size
            }
        ):
            return [float(target) for target in targets]
        capped |= over_cap


def test_excess_is_redistributed_by_weight():
    assert allocate_source_targets([10, 100, 90, 0], [3, 1, 2, 3], 1.5, 2) == [
        20,
        100,
        180,
        0,
    ]
    assert allocate_source_targets([10, 100], [1, 0], 1.5, 2) == [20, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_a_permutation(size):
    orders = [
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2**63)
    ]
    assert all(sorted(order) == list(range(size)) for order in orders)
    assert size < 16 or orders[0].tolist() != orders[1].tolist()


def test_shard_counts_vary_around_weights_and_sum_to_targets():
    schedule = Schedule(
        np.array([30_005, 0, 9_000, 7]),
        np.array([20_003, 0, 18_000, 10]),
        10,
        100,
        seed=1,
    )
    counts = np.array([schedule.counts(shard)[1] for shard in range(schedule.shards)])
    assert counts.sum(axis=0).tolist() == [2001, 0, 1800, 2] and set(
        counts[:-1].sum(axis=1)
    ) == {100}
    assert 2 < counts[:-1, 0].std() < 12
    slots = [
        slot
        for shard in range(schedule.shards)
        for slot in schedule.slots(shard).to_pylist()
    ]
    assert len(
        {(slot["source_no"], slot["epoch"], slot["block"]) for slot in slots}
    ) == len(slots)
    assert [
        sum(slot["slot_words"] for slot in slots if slot["source_no"] == i)
        for i in range(4)
    ] == [20_003, 0, 18_000, 10]


def test_job_meets_source_targets_to_nearest_word(spark, corpus_dir):
    rows = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), src)
        for doc_id, text, src in read_corpus_rows(corpus_dir)
    ]
    source_names = sorted(
        {source for *_, source in rows}, key=lambda name: (name is None, name)
    )
    sizes = {
        name: sum(size for _, size, source in rows if source == name)
        for name in source_names
    }
    targets = dict(zip(source_names, expected_capped_targets(list(sizes.values()))))
    usage = jobs.source_mix(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:4] for row in usage],
        [(doc_id, size, sizes[src], targets[src]) for doc_id, size, src in rows],
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for name in source_names:
        assert (
            abs(sum(row.taken for row in usage if row.source == name) - targets[name])
            <= 0.5
        )


def test_pieces_mixed_documents_and_usage_are_consistent(spark):
    def build_mix_plan(rows: list[tuple], partitions: int) -> mixing.MixPlan:
        weights = {"hot": 1, "a": 1, None: 5}
        return mix_sources(
            documents(spark, rows, partitions),
            weights,
            0.8,
            block_words=16,
            shard_blocks=20,
        )

    plan = build_mix_plan(TAGGED_WORD_ROWS, 2)
    pieces = plan.pieces().collect()
    words_by_slot = defaultdict(list)
    assert_same_rows(build_mix_plan(TAGGED_WORD_ROWS[::-1], 5).pieces(), pieces)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(words_by_slot[piece.shard, piece.slot])
        words_by_slot[piece.shard, piece.slot] += TAGGED_WORD_ROWS[piece.doc_id][
            1
        ].split()[piece.first_word :][: piece.words]
    assert sorted(words_by_slot) == [divmod(i, 20) for i in range(len(words_by_slot))]
    assert sum(len(words) != 16 for words in words_by_slot.values()) <= 6

    word_counts = Counter(word for words in words_by_slot.values() for word in words)
    assert word_counts == Counter(
        word for row in plan.mixed_documents().collect() for word in row.text.split()
    )
    counts_by_doc = Counter(int(word.split(".")[1]) for word in word_counts.elements())
    assert_same_rows(
        plan.usage().select("doc_id", "taken"),
        [(doc_id, counts_by_doc[doc_id]) for doc_id in range(300)],
    )
    repeat_counts = {
        name: {count for word, count in word_counts.items() if word.startswith(name)}
        for name in ("hot", "a", "None")
    }
    assert repeat_counts == {"hot": {1}, "a": {1, 2}, "None": {2}} and not any(
        word[0] == "b" for word in word_counts
    )


def test_two_full_epochs_emit_each_non_blank_row_twice(spark):
    input_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    non_blank_rows = [row for row in input_df.collect() if (row.text or "").strip()]
    assert_same_rows(
        mix_sources(input_df, [1], budget=2).mixed_documents(), non_blank_rows * 2
    )


def test_texts_are_shuffled_once(spark, small_dir):
    no_broadcast_session = clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    mixed_df = jobs.build_training_mix(
        jobs.read_corpus_table(no_broadcast_session, small_dir)
    ).mixed_documents()
    # Expect one exchange per join side: the texts and the word ranges sampled from them.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^,]*content", get_physical_plan(mixed_df)
            )
        )
        == 2
    )


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="more than 3 sources"):
        mix_sources(documents(spark, TAGGED_WORD_ROWS), [1])
