import json

import pyarrow.parquet as pq
import pytest

from deskdata.plans import snapshots
from deskdata.plans import snapshots_sql as q
from oracle import assert_matches

CASES = [
    (snapshots.snapshot_validity_gate, q.SNAPSHOT_VALIDITY_GATE_SQL),
    (snapshots.snapshot_ticket_shred, q.SNAPSHOT_TICKET_SHRED_SQL),
    (snapshots.snapshot_user_shred, q.SNAPSHOT_USER_SHRED_SQL),
    (snapshots.load_snapshot_files, q.LOAD_SNAPSHOT_FILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_snapshot_job_matches_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert_matches(job(spark, path), sql, path)


def _paths(obj, prefix=""):
    """Brute force: paths whose value is not an object, at any depth."""
    out = set()
    for k, v in obj.items():
        p = f"{prefix}.{k}" if prefix else k
        if isinstance(v, dict):
            out |= _paths(v, p)
        else:
            out.add(p)
    return out


def test_column_profile_matches_brute_force(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    files = pq.read_table(f"{path}/snapshot_files.parquet").to_pylist()
    expected = {}
    for f in files:
        try:
            doc = json.loads(f["content"])
        except ValueError:
            continue
        docs = doc if isinstance(doc, list) else [doc]
        for d in docs:
            if isinstance(d, dict):
                for p in _paths(d):
                    key = (f["file_path"], p)
                    expected[key] = expected.get(key, 0) + 1
    got = {(r.file_path, r.column_path): r.documents for r in snapshots.column_profile(spark, path).collect()}
    assert got == expected
