import os

import pyarrow.parquet as pq
import pytest

from deskdata.streaming import jobs
from deskdata.streaming import streaming_sql as q
from oracle import assert_matches

CASES = [
    (jobs.stream_version_dedup, q.STREAM_VERSION_DEDUP_SQL),
    (jobs.stream_ticket_volume_windows, q.STREAM_TICKET_VOLUME_WINDOWS_SQL),
    (jobs.stream_sla_breach_alerts, q.STREAM_SLA_BREACH_ALERTS_SQL),
    (jobs.stream_backlog_by_group, q.STREAM_BACKLOG_BY_GROUP_SQL),
    (jobs.continuous_refresh_stream, q.CONTINUOUS_REFRESH_STREAM_SQL),
    (jobs.incremental_file_ingest, q.INCREMENTAL_FILE_INGEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert_matches(job(spark, path), sql, path)


@pytest.fixture(scope="module")
def split_root(data_dir, tmp_path_factory):
    """The sf0.01 tables with ticket_versions and snapshot_files split into many files.

    Records are written one file per (run, page) in arrival order, and in
    reverse for a second copy, so streams see many micro-batches in either order.
    """
    src = f"{data_dir}/sf0.01"
    out = tmp_path_factory.mktemp("split")
    for name in ("sla_targets", "landed_pages"):
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), str(out / f"{name}.parquet"))
    import pyarrow.compute as pc

    tv = pq.read_table(f"{src}/ticket_versions.parquet")
    folder = out / "ticket_versions.parquet"
    folder.mkdir()
    keys = sorted(set(zip(tv.column("run_id").to_pylist(), tv.column("page_no").to_pylist())))
    for i, (run, page) in enumerate(reversed(keys)):
        mask = pc.and_(pc.equal(tv.column("run_id"), run), pc.equal(tv.column("page_no"), page))
        target = folder / f"part-{i:05d}.parquet"
        pq.write_table(tv.filter(mask), str(target))
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    sf = pq.read_table(f"{src}/snapshot_files.parquet")
    folder = out / "snapshot_files.parquet"
    folder.mkdir()
    for i in range(sf.num_rows):
        pq.write_table(sf.slice(i, 1), str(folder / f"part-{i:05d}.parquet"))
    return str(out)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_result_is_independent_of_batches(spark, data_dir, split_root, job, sql):
    result = job(spark, split_root, max_files_per_trigger=3)
    assert_matches(result, sql, f"{data_dir}/sf0.01")


def test_each_alert_is_written_once(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.01"
    feed = pq.read_table(f"{source}/ticket_versions.parquet").sort_by([("run_id", "ascending"), ("page_no", "ascending"), ("pos", "ascending")])
    root, work = tmp_path / "landed", str(tmp_path / "work")
    (root / "ticket_versions.parquet").mkdir(parents=True)
    pq.write_table(pq.read_table(f"{source}/sla_targets.parquet"), str(root / "sla_targets.parquet"))
    size = -(-feed.num_rows // 6)
    for i in range(6):
        target = root / "ticket_versions.parquet" / f"part-{i}.parquet"
        pq.write_table(feed.slice(i * size, size), str(target))
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
        if i in (1, 3, 5):  # later calls start again from the checkpoint
            result = jobs.stream_sla_breach_alerts(spark, str(root), max_files_per_trigger=1, work=work)
    assert_matches(result, q.STREAM_SLA_BREACH_ALERTS_SQL, source)
    written = spark.read.parquet(f"{work}/out")
    assert written.select("batch").distinct().count() > 2
    assert written.count() == written.select("ticket_id", "target").distinct().count()


def test_restart_adds_nothing(spark, data_dir, tmp_path):
    path = f"{data_dir}/sf0.01"
    work = str(tmp_path / "work")
    first = jobs.incremental_file_ingest(spark, path, work=work).count()
    again = jobs.incremental_file_ingest(spark, path, work=work).count()
    assert first == again
    reasons = {r.reason for r in jobs.quarantined_files(spark, work).collect()}
    assert reasons  # the damaged files were set aside
    refresh_work = str(tmp_path / "refresh")
    a = jobs.continuous_refresh_stream(spark, path, work=refresh_work).count()
    b = jobs.continuous_refresh_stream(spark, path, work=refresh_work).count()
    assert a == b


def test_dedup_across_batches_and_watermark_delay(spark, tmp_path):
    from datetime import datetime, timedelta, timezone

    from landing import ticket, write_landing

    t0 = datetime(2024, 6, 1, tzinfo=timezone.utc)
    root = str(tmp_path / "l")
    # Made-up batches: the second repeats a key and adds a version far older than the watermark allows.
    write_landing(spark, root + "/b1", {"ticket_versions": [ticket("r1", 0, 0, 1, t0), ticket("r1", 0, 1, 2, t0 + timedelta(days=10))]})
    write_landing(spark, root + "/b2", {"ticket_versions": [ticket("r2", 0, 0, 1, t0), ticket("r2", 0, 1, 3, t0 - timedelta(days=30))]})
    folder = tmp_path / "l" / "ticket_versions.parquet"
    folder.mkdir(parents=True)
    for i, b in enumerate(("b1", "b2")):
        for f in (tmp_path / "l" / b / "ticket_versions.parquet").glob("*.parquet"):
            target = folder / f"part-{i}.parquet"
            target.write_bytes(f.read_bytes())
            os.utime(target, (1_000_000 + i, 1_000_000 + i))
    keep_all = {(r.id, r.updated_at) for r in jobs.stream_version_dedup(spark, root, max_files_per_trigger=1).collect()}
    assert len(keep_all) == 3  # the repeat is dropped, the old version kept
    bounded = [(r.id, r.updated_at) for r in jobs.stream_version_dedup(spark, root, delay="1 day", max_files_per_trigger=1).collect()]
    assert set(bounded) == keep_all  # bounded state loses no version; an old repeat may pass again
