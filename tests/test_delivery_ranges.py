"""Copies are known by ranges of offsets, which stay few as the topic grows."""

import random

from tickwise.streaming.delivery import BLOCK, MessageLanding

SCHEMA = "partition int, offset long, value string"


def land(spark, root, deliveries):
    landing = MessageLanding(root, lambda messages: messages)
    for batch, ids in enumerate(deliveries):
        rows = [(p, o, f"{p}-{o}") for p, o in ids]
        landing(spark.createDataFrame(rows, SCHEMA).coalesce(2), batch)
    seen = spark.read.parquet(f"{root}/batches/{len(deliveries) - 1:012d}/seen").collect()
    return sorted((r.partition, r.offset) for r in landing.rows(spark).collect()), sorted(map(tuple, seen))


def test_copies_and_gaps_over_many_batches(spark, tmp_path):
    draw = random.Random(4)
    ids = [(p, o) for p in (0, 1) for o in range(BLOCK - 150, BLOCK + 150) if o % 97]
    draw.shuffle(ids)
    deliveries = [ids[at : at + 150] + draw.choices(ids, k=60) for at in range(0, len(ids), 150)]
    got, seen = land(spark, f"{tmp_path}/topic", deliveries)
    assert got == sorted(ids)
    covered = [(p, o) for p, first, last in seen for o in range(first, last + 1)]
    assert covered == sorted(ids)
    assert all(a[0] != b[0] or a[2] + 1 < b[1] for a, b in zip(seen, seen[1:]))


def test_a_partition_without_gaps_needs_one_range(spark, tmp_path):
    size = 3 * BLOCK
    deliveries = [[(0, o) for o in range(at, at + size)] for at in (0, size, size // 2)]
    got, seen = land(spark, f"{tmp_path}/topic", deliveries)
    assert len(got) == 2 * size and seen == [(0, 0, 2 * size - 1)]


def test_a_batch_of_copies_and_a_repeated_batch_add_nothing(spark, tmp_path):
    root = f"{tmp_path}/topic"
    land(spark, root, [[(0, 1), (0, 2)], [(0, 2), (0, 1)]])
    got, seen = land(spark, root, [[(0, 1), (0, 2)], [(0, 2), (0, 1)]])
    assert got == [(0, 1), (0, 2)] and seen == [(0, 1, 2)]
