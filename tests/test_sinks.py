"""Tables kept current by batches: replays are harmless and the newest row
of a key wins, before and after compaction."""

import glob

import pytest

from imobi.sources.sinks import KeyedTable

SCHEMA = "k bigint, v string"


def _newest(batches):
    state = {}
    for rows in batches:
        state.update(dict(rows))
    return sorted(state.items())


@pytest.mark.parametrize("compact_every", [1, 2, 3, 10])
def test_keyed_table_newest_row_wins(spark, scratch, compact_every):
    # Key 1 changes in every batch (a hot key); key 4 appears late; key 2 never
    # changes after the first batch.
    batches = [
        [(1, "a0"), (2, "b0"), (3, None)],
        [(1, "a1"), (3, "c1")],
        [(1, "a2"), (4, "d2")],
        [(1, None)],
        [(1, "a4"), (3, "c4"), (5, "e4")],
    ]
    table = KeyedTable(spark, f"{scratch}/t", "k", compact_every)
    assert table.read(SCHEMA).count() == 0
    for i, rows in enumerate(batches):
        table.upsert(i, spark.createDataFrame(rows, SCHEMA))
        got = sorted(tuple(r) for r in table.read().select("k", "v").collect())
        assert got == _newest(batches[:i + 1]), (compact_every, i)
    bases = glob.glob(f"{scratch}/t/base/batch=*/_SUCCESS")
    assert len(bases) == len(batches) // compact_every


def test_keyed_table_skips_replayed_batch(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "k", compact_every=2)
    table.upsert(0, spark.createDataFrame([(1, "a0"), (2, "b0")], SCHEMA))
    table.upsert(1, spark.createDataFrame([(1, "a1")], SCHEMA))
    # A micro-batch run again after a failure brings other values; they are ignored.
    table.upsert(1, spark.createDataFrame([(1, "replayed"), (9, "replayed")], SCHEMA))
    table.upsert(0, spark.createDataFrame([(2, "replayed")], SCHEMA))
    got = sorted(tuple(r) for r in table.read().select("k", "v").collect())
    assert got == [(1, "a1"), (2, "b0")]


def test_keyed_table_batch_writes_only_its_rows(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "k", compact_every=100)
    table.upsert(0, spark.createDataFrame([(i, "x") for i in range(50)], SCHEMA))
    table.upsert(1, spark.createDataFrame([(7, "y")], SCHEMA))
    change = sorted(glob.glob(f"{scratch}/t/changes/batch=*"))[-1]
    assert spark.read.parquet(change).count() == 1
    assert table.read().count() == 50


def test_keyed_table_matches_a_dict_replay(spark):
    """Random batches, compaction intervals and replays: the table always
    reads as a dict updated batch by batch."""
    import tempfile

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    batch = st.dictionaries(st.integers(0, 6), st.one_of(st.none(), st.text("ab", max_size=2)),
                            min_size=1, max_size=4)

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(batches=st.lists(batch, min_size=1, max_size=4), compact_every=st.integers(1, 3),
           replay=st.booleans())
    def check(batches, compact_every, replay):
        table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-"), "k", compact_every)
        for i, rows in enumerate(batches):
            table.upsert(i, spark.createDataFrame(sorted(rows.items()), SCHEMA))
            if replay:
                table.upsert(i, spark.createDataFrame([(99, "replayed")], SCHEMA))
        got = sorted(tuple(r) for r in table.read().select("k", "v").collect())
        assert got == _newest([list(b.items()) for b in batches])

    check()
