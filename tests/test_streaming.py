"""Streaming jobs end equal to their batch counterparts, across batches and restarts."""

import os

import pyarrow.parquet as pq

from facturo import jobs
from facturo.sources.tables import read_table
from facturo.streaming import bills_stream


def _split_bills(src_dir, out_dir, parts):
    """Write the bills export as ``parts`` files in arrival (table) order."""
    table = pq.read_table(os.path.join(src_dir, "bills.parquet"))
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_monthly_stream_over_batches_and_restart(spark, mid_dir, scratch_dir):
    staged = f"{scratch_dir}/staged"
    files = _split_bills(mid_dir, staged, 6)
    incoming = f"{scratch_dir}/incoming"
    os.makedirs(incoming)
    billings, societies = read_table(spark, mid_dir, "billings"), read_table(spark, mid_dir, "societies")
    for f in files[:3]:
        os.link(f, os.path.join(incoming, os.path.basename(f)))
    table, ck = f"{scratch_dir}/monthly", f"{scratch_dir}/ck"
    stream = bills_stream.bill_stream(spark, incoming, max_files_per_trigger=1)
    bills_stream.streaming_monthly_consumption(stream, billings, societies, table, ck)
    # Restart from saved progress after more files arrived.
    for f in files[3:]:
        os.link(f, os.path.join(incoming, os.path.basename(f)))
    stream = bills_stream.bill_stream(spark, incoming, max_files_per_trigger=2)
    result = bills_stream.streaming_monthly_consumption(stream, billings, societies, table, ck)
    assert _same(result, jobs.monthly_consumption(spark, mid_dir))
    # A run with nothing new changes nothing.
    again = bills_stream.streaming_monthly_consumption(
        bills_stream.bill_stream(spark, incoming), billings, societies, table, ck
    )
    assert _same(again, result)


def test_repeated_documents_across_files_count_once(spark, mid_dir, scratch_dir):
    incoming = f"{scratch_dir}/incoming"
    files = _split_bills(mid_dir, incoming, 3)
    # The same export arriving again later must not change any total.
    for i, f in enumerate(files):
        os.link(f, os.path.join(incoming, f"again-{i}.parquet"))
    stream = bills_stream.bill_stream(spark, incoming, max_files_per_trigger=2)
    result = bills_stream.streaming_daily_billing(stream, f"{scratch_dir}/daily", f"{scratch_dir}/ck")
    expected = jobs.streaming_daily_billing(spark, mid_dir)
    assert _same(result, expected)


def test_quarantine_stream_equals_batch_validation(spark, mid_dir, scratch_dir):
    incoming = f"{scratch_dir}/incoming"
    _split_bills(mid_dir, incoming, 4)
    stream = bills_stream.bill_stream(spark, incoming, max_files_per_trigger=1)
    valid = bills_stream.streaming_bill_quarantine(stream, f"{scratch_dir}/valid", f"{scratch_dir}/q", f"{scratch_dir}/ck")
    assert _same(valid, jobs.bills_validated(spark, mid_dir))
    quarantined = bills_stream.read_quarantine(spark, f"{scratch_dir}/q")
    assert quarantined.count() == quarantined.select("_id").distinct().count()
    distinct_ids = read_table(spark, mid_dir, "bills").select("_id").distinct().count()
    assert valid.count() + quarantined.count() == distinct_ids


def test_ledger_stream_equals_batch_ledger(spark, mid_dir, scratch_dir):
    incoming = f"{scratch_dir}/incoming"
    _split_bills(mid_dir, incoming, 3)
    billings, societies = read_table(spark, mid_dir, "billings"), read_table(spark, mid_dir, "societies")
    history = read_table(spark, mid_dir, "consumption_history", with_order=True)
    stream = bills_stream.bill_stream(spark, incoming, max_files_per_trigger=1)
    result = bills_stream.streaming_ledger_upsert(
        stream, billings, societies, history, f"{scratch_dir}/m", f"{scratch_dir}/l", f"{scratch_dir}/ck"
    )
    assert _same(result, jobs.current_ledger(spark, mid_dir))


def test_late_arrivals_stream(spark, mid_dir):
    result = jobs.streaming_late_arrivals(spark, mid_dir)
    assert result.count() > 0
    assert result.where("late_bills <= 0").count() == 0


def test_replayed_batch_changes_nothing(spark, mid_dir, scratch_dir):
    incoming = f"{scratch_dir}/incoming"
    _split_bills(mid_dir, incoming, 3)
    billings, societies = read_table(spark, mid_dir, "billings"), read_table(spark, mid_dir, "societies")
    history = read_table(spark, mid_dir, "consumption_history", with_order=True)
    ck, monthly, ledger_table = f"{scratch_dir}/ck", f"{scratch_dir}/m", f"{scratch_dir}/l"

    def run():
        stream = bills_stream.bill_stream(spark, incoming, max_files_per_trigger=1)
        return bills_stream.streaming_ledger_upsert(stream, billings, societies, history, monthly, ledger_table, ck)

    first = run().collect()
    # Leave the last batch half written and not committed, as after a crash in the middle of its writes.
    commits = sorted(os.listdir(f"{ck}/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    last = [n for n in commits if n.isdigit()][-1]
    os.remove(f"{ck}/commits/{last}")
    if os.path.exists(f"{ck}/commits/.{last}.crc"):
        os.remove(f"{ck}/commits/.{last}.crc")
    os.remove(f"{monthly}/increment-{last}/_SUCCESS")
    os.remove(f"{ledger_table}/increment-{int(last) + 1}/_SUCCESS")
    again = run()
    assert _same(again, spark.createDataFrame(first, again.schema))
    assert _same(again, jobs.current_ledger(spark, mid_dir))


def test_streams_without_qualifying_bills_are_empty(spark, scratch_dir):
    # Made-up bill of a type that is never billed and that arrived on time.
    bill = "SELECT 'a' AS _id, 'quote' AS type, timestamp'2025-01-01' AS createdAt, timestamp'2025-01-01' AS updatedAt"
    spark.sql(bill).write.parquet(f"{scratch_dir}/in")
    stream = bills_stream.bill_stream(spark, f"{scratch_dir}/in")
    daily = bills_stream.streaming_daily_billing(stream, f"{scratch_dir}/daily", f"{scratch_dir}/ck1")
    late = bills_stream.streaming_late_arrivals(stream, f"{scratch_dir}/late", f"{scratch_dir}/ck2")
    assert daily.columns == ["day", "type", "bills", "amount"] and daily.count() == 0
    assert late.columns == ["arrival_day", "late_bills", "oldest_created_at", "amount"] and late.count() == 0
