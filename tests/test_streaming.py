"""Stream jobs: results equal the batch definitions across batches, restarts and replays."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import compare
from vendorlens import runs
from vendorlens.sources.readers import read_movements, read_po_headers
from vendorlens.streaming import jobs
from vendorlens.sources.sinks import table_path
from vendorlens.streaming.ledger import movement_stream


@pytest.fixture(scope="module")
def log_files(spark, data_root):
    """The smallest log cut into four files by entry time; every tenth entry is copied again
    into the last file, so copies arrive in different micro-batches."""
    log = read_movements(spark, f"{data_root}/sf0.001/movement.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bounds = log.approxQuantile("log_id", [0.25, 0.5, 0.75], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    parts = []
    for i in range(4):
        part = log.where((F.col("log_id") > edges[i]) & (F.col("log_id") <= edges[i + 1]))
        if i == 3:
            part = part.unionByName(log.where(F.col("log_id") % 10 == 0))
        parts.append(part)
    return log, folder, parts


def _drop(folder, parts, upto):
    for i in range(upto):
        path = f"{folder}/part{i}"
        if not os.path.exists(path):
            parts[i].coalesce(1).write.parquet(path)
            for name in os.listdir(path):
                if name.endswith(".parquet"):
                    os.rename(f"{path}/{name}", f"{folder}/log-{i}.parquet")


def test_dedup_and_totals_survive_restarts(spark, log_files):
    log, src, parts = log_files
    stream_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    incoming = f"{stream_dir}/incoming"
    os.makedirs(incoming)
    work_dedup, work_daily = f"{stream_dir}/dedup", f"{stream_dir}/daily"

    def run():
        s = movement_stream(spark, incoming, "log-*.parquet", max_files_per_trigger=1)
        jobs.dedup_job(s, work_dedup)
        s = movement_stream(spark, incoming, "log-*.parquet", max_files_per_trigger=1)
        jobs.daily_receipts_job(s, work_daily)

    _drop(incoming, parts, 2)
    run()
    _drop(incoming, parts, 4)
    run()
    want = compare.rows_of_spark(log.dropDuplicates(["log_id"]))
    assert compare.rows_of_spark(jobs.dedup_result(spark, work_dedup)) == want
    daily = compare.rows_of_spark(jobs.daily_receipts_result(spark, work_daily))

    # Forget the commit of the last batch, as if the job stopped before committing it.
    commits = f"{work_daily}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    run()
    assert compare.rows_of_spark(jobs.daily_receipts_result(spark, work_daily)) == daily
    run()
    assert compare.rows_of_spark(jobs.dedup_result(spark, work_dedup)) == want

    receipts = log.dropDuplicates(["log_id"]).where("tran_type = 12 and tran_date is not null")
    batch = receipts.groupBy("tran_date", "item_id", "supplier_id").agg(F.count("*"))
    got = jobs.daily_receipts_result(spark, work_daily).select(
        "tran_date", "item_id", "supplier_id", "receipts")
    assert compare.rows_of_spark(got) == compare.rows_of_spark(batch)


def test_late_entries(spark, log_files):
    log, _, _ = log_files
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = movement_stream(spark, os.path.dirname(log.inputFiles()[0]), "movement.parquet")
    jobs.late_entry_alerts_job(s, work, 20)
    got = jobs.late_entry_alerts_result(spark, work).collect()
    assert got and all(r.lag_days > 20 for r in got)
    assert len({r.log_id for r in got}) == len(got)


def test_folder_exports_late_headers_and_replaced_exports(spark, data_root):
    """Every stream report gives the same rows from a folder of part files as from one file, also
    when its first file has no row of interest, and follows an export that is replaced."""
    source = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("po_header", "item_master"):
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    log = spark.read.parquet(f"{source}/movement.parquet")
    log.where("tran_type = 31").coalesce(1).write.parquet(f"{folder}/movement.parquet")
    reports = [runs.stream_iqc_balance, runs.stream_receipt_lead_days, runs.stream_daily_receipts]
    assert [r(spark, folder).count() for r in reports] == [0, 0, 0]
    log.where("tran_type <> 31").repartition(3).write.mode("append").parquet(f"{folder}/movement.parquet")
    for report in reports:
        want = compare.rows_of_spark(report(spark, source))
        assert want and compare.rows_of_spark(report(spark, folder)) == want
    no_headers = read_po_headers(spark, f"{source}/po_header.parquet").limit(0)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.receipt_lead_days_job(movement_stream(spark, f"{folder}/movement.parquet"), work)
    assert jobs.receipt_lead_days_result(spark, work, no_headers).count() == 0
    assert jobs.receipt_lead_days_result(spark, work, read_po_headers(spark, f"{source}/po_header.parquet")).count() > 0


def test_only_new_files_are_read(spark, data_root):
    """While an export gains files, its stream goes on; a replaced file starts it anew."""
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.read.parquet(f"{data_root}/sf0.001/movement.parquet").where("tran_type = 24").dropDuplicates(["log_id"])
    early, late = log.where("log_id % 3 > 0"), log.where("log_id % 3 = 0")
    early.coalesce(1).write.parquet(f"{source}/movement.parquet")
    runs.stream_movement_dedup(spark, source)
    late.coalesce(1).write.mode("append").parquet(f"{source}/movement.parquet")
    assert compare.rows_of_spark(runs.stream_movement_dedup(spark, source)) == compare.rows_of_spark(log)
    state = table_path(spark, f"streams-v{runs.STREAM_LAYOUT}/movement_dedup", source)
    assert os.listdir(state) == ["0"]
    batches = spark.read.parquet(f"{state}/0/ledger").groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [tuple(b) for b in batches] == [(0, early.count()), (1, late.count())]

    fewer = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/part"
    late.limit(5).coalesce(1).write.parquet(fewer)
    part = next(n for n in os.listdir(fewer) if n.endswith(".parquet"))
    old = sorted((n for n in os.listdir(f"{source}/movement.parquet") if n.endswith(".parquet")),
                 key=lambda n: os.path.getmtime(f"{source}/movement.parquet/{n}"))[0]
    os.remove(f"{source}/movement.parquet/.{old}.crc")
    os.replace(f"{fewer}/{part}", f"{source}/movement.parquet/{old}")
    assert runs.stream_movement_dedup(spark, source).count() == late.count()
    assert sorted(os.listdir(state)) == ["0", "1"]
