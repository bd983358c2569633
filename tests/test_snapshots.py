import pytest
from pyspark.errors import AnalysisException

from fleetlake.plans import snapshots as snap
from tests.oracle import assert_same

CASES = [
    (snap.truck_age, snap.TRUCK_AGE_SQL, True),
    (snap.clone_table, snap.CLONE_TABLE_SQL, False),
    (snap.fix_truck_make, snap.FIX_TRUCK_MAKE_SQL, False),
    (snap.add_truck_age_column, snap.ADD_TRUCK_AGE_COLUMN_SQL, False),
    (snap.backfill_truck_age, snap.BACKFILL_TRUCK_AGE_SQL, False),
    (snap.read_before_statement, snap.READ_BEFORE_STATEMENT_SQL, False),
    (snap.restore_table, snap.RESTORE_TABLE_SQL, False),
    (snap.swap_tables, snap.SWAP_TABLES_SQL, False),
    (snap.drop_undrop, snap.DROP_UNDROP_SQL, False),
    (snap.drop_truck_age_column, snap.DROP_TRUCK_AGE_COLUMN_SQL, False),
    (snap.truck_repair, snap.TRUCK_REPAIR_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_workflow_state_matches_sql(spark, odd_dir, job, sql, ordered):
    assert_same(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_changes_of_one_table_never_reach_the_other(spark, odd_dir, scratch):
    w = snap.workspace(spark, odd_dir, f"{scratch}/repair")
    production = rows(w.read(snap.PROD))
    snap.set_wrong_age(w, snap.DEFAULT_AS_OF)
    assert rows(w.read(snap.PROD)) == production and any("Ford_" in r for r in production)
    assert {r.truck_age for r in w.read(snap.DEV).where("year is not null").collect()} == {1}
    copy = rows(w.read(snap.DEV))
    w.save(snap.PROD, w.read(snap.PROD).union(w.read(snap.PROD).limit(2)), "INSERT", "insert two trucks")
    assert w.read(snap.PROD).count() == len(production) + 2 and rows(w.read(snap.DEV)) == copy


def test_history_swap_and_drop(spark, odd_dir, scratch):
    w = snap.workspace(spark, odd_dir, f"{scratch}/history")
    production = rows(w.read(snap.PROD))
    snap.restore(w)
    assert w.read(snap.DEV).where("truck_age is not null").isEmpty()
    # The wrong rows stay in the history, as the state before the restore.
    restored = w.changes().where("query_type = 'CREATE_TABLE_AS_SELECT'").first().query_id
    assert {r.truck_age for r in w.read_before(snap.DEV, restored).where("year is not null").collect()} == {1}
    repaired = rows(w.read(snap.DEV))
    snap.swap(w)
    assert rows(w.read(snap.PROD)) == repaired and rows(w.read(snap.DEV)) == production
    snap.swap(w)
    assert rows(w.read(snap.PROD)) == production and rows(w.read(snap.DEV)) == repaired
    snap.drop(snap.drop(w, snap.PROD), snap.PROD)  # a second drop is no error
    with pytest.raises(AnalysisException):
        w.read(snap.PROD)
    assert rows(snap.undrop(w, snap.PROD).read(snap.PROD)) == production
    logged = [r.query_type for r in w.changes().where("table_name = 'truck'").orderBy("start_time").collect()]
    assert logged == ["CREATE_TABLE", "ALTER_TABLE_SWAP", "ALTER_TABLE_SWAP", "DROP", "UNDROP"]
