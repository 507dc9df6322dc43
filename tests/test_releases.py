"""Releases of the reports, the close of a fiscal year and repeated runs, stopped at every write."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from facturo import jobs
from facturo.plans import consumption, ledger, releases, reports
from facturo.sources.delimited import read_text
from facturo.sources.tables import free_version, inputs_digest, published_versions, read_table, replace_table


def files(path):
    return sorted((os.path.join(d, f), os.stat(os.path.join(d, f)).st_mtime_ns) for d, _, names in os.walk(path) for f in names)


def made_up_reports(spark, n, warning=True):
    """Small made-up reports with repeated rows, nulls, quotes and line breaks."""
    rows = [("a", 'say "x",\n y'), ("a", 'say "x",\n y'), (None, ""), ("", None), *[(f"r{i}", " é ") for i in range(n)]]
    report = spark.createDataFrame(rows, "raison string, address string")
    return {name: report for name in reports.DESTINATIONS} | ({} if warning else {"warning": None})


def contents(spark, release):
    return {name: Counter(map(tuple, read_text(spark, f"{release}/{name}", ",").collect())) for name in releases.release_contents(spark, release)}


def test_changes_between_releases_count_repeated_rows(spark, scratch_dir):
    releases.publish_release(spark, made_up_reports(spark, 3), scratch_dir)
    first = {r.destination: tuple(r)[1:] for r in releases.release_changes(spark, scratch_dir).collect()}
    assert first == {name: (0, 7, 7, 0) for name in reports.DESTINATIONS}
    later = made_up_reports(spark, 3, warning=False)
    later["entities"] = spark.createDataFrame([("a", 'say "x",\n y'), ("R0", " é "), ("r1", " é ")], "raison string, address string")
    releases.publish_release(spark, later, scratch_dir)
    found = {r.destination: tuple(r)[1:] for r in releases.release_changes(spark, scratch_dir).collect()}
    unchanged = (7, 7, 0, 0)
    assert found == {
        "conso_updated": unchanged, "tarif_nego": unchanged, "entities_unactive": unchanged,
        "warning": (7, 0, 0, 7), "entities": (7, 3, 1, 5),
    }


def shuffled_bytes(df):
    """Bytes of the rows that ``df`` exchanges between tasks when it runs."""
    df.collect()

    def sizes(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return sizes(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return sizes(node.plan())
        own = node.metrics().apply("dataSize").value() if name == "ShuffleExchangeExec" else 0
        return own + sum(sizes(node.children().apply(i)) for i in range(node.children().size()))

    return sizes(df._jdf.queryExecution().executedPlan())


def test_wide_reports_cost_no_more_to_compare_and_little_to_keep(spark, scratch_dir):
    sizes = {}
    for width in (1, 200):
        root, rows = f"{scratch_dir}/{width}", [(f"r{i}", f"{i % 7} street " * width) for i in range(500)]
        report = spark.createDataFrame(rows, "raison string, address string")
        for n in (400, 500):
            releases.publish_release(spark, {"entities": report.limit(n)}, root)
        changes = releases.release_changes(spark, root)
        assert [tuple(r) for r in changes.collect()] == [("entities", 400, 500, 100, 0)]
        sizes[width] = shuffled_bytes(changes)
    assert 0 < sizes[200] < 1.1 * sizes[1]
    kept = sum(os.path.getsize(name) for name, _ in files(f"{root}/v=1/entities"))
    assert kept < 0.2 * sum(len(a) + len(b) for a, b in rows)


def test_texts_that_join_to_the_same_row_are_told_apart(spark, scratch_dir):
    first = [("ab", ""), ("a,b", "c"), ('a","b', "c"), ("é", None)]
    second = [("a", "b"), ("a", "b,c"), ("a", 'b","c'), ("é", "")]
    for rows in (first, second):
        report = spark.createDataFrame(rows, "raison string, address string")
        releases.publish_release(spark, {"entities": report}, scratch_dir)
    assert [tuple(r) for r in releases.release_changes(spark, scratch_dir).collect()] == [("entities", 4, 4, 3, 3)]


def test_a_ledger_kept_together_has_the_same_rows(spark, mid_dir):
    history = read_table(spark, mid_dir, "consumption_history", with_order=True)
    twice = history.unionByName(history.withColumn("_order_row", F.col("_order_row") + 1_000_000).withColumn("count", F.lit(7).cast("bigint")))
    current = jobs.conformed_consumption(spark, mid_dir)
    plain, together = (consumption.consumption_ledger(twice, current, by) for by in ((), ("billingId",)))
    assert together.count() == plain.count()
    assert together.exceptAll(plain).isEmpty()


@pytest.mark.parametrize("written", range(6))
def test_a_stopped_release_leaves_the_old_one_whole(spark, scratch_dir, monkeypatch, written):
    for n in (1, 2):
        releases.publish_release(spark, made_up_reports(spark, n), scratch_dir)
    before = [contents(spark, release) for release in published_versions(spark, scratch_dir)]
    done = []

    def stopping(*args, write=reports.write_destination, **options):
        if len(done) == written:
            raise KeyboardInterrupt
        done.append(write(*args, **options))
        return done[-1]

    def never_published(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(reports, "write_destination", stopping)
        patch.setattr(releases, "publish_version", never_published)
        releases.publish_release(spark, made_up_reports(spark, 3), scratch_dir)
    assert [contents(spark, release) for release in published_versions(spark, scratch_dir)] == before
    releases.publish_release(spark, made_up_reports(spark, 3), scratch_dir)
    new, old = published_versions(spark, scratch_dir)
    assert contents(spark, old) == before[0]
    assert all(sum(rows.values()) == 7 for rows in contents(spark, new).values())


def test_release_changes_of_the_tables(spark, mid_dir):
    changes = {r.destination: r for r in jobs.report_release_changes(spark, mid_dir).collect()}
    assert set(changes) == set(reports.DESTINATIONS)
    assert all(r.rows_after == r.rows_before + r.added - r.removed for r in changes.values())
    assert changes["conso_updated"].added > 0
    assert changes["entities"].added == changes["entities"].removed == 0


def test_closing_a_year_again_writes_nothing(spark, mid_dir, scratch_dir, monkeypatch):
    frozen, opened = jobs.current_ledger(spark, mid_dir), jobs.conformed_consumption(spark, mid_dir).limit(5)

    def never_published(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ledger, "publish_version", never_published)
        ledger.close_fiscal_year(frozen, opened, scratch_dir)
    assert published_versions(spark, scratch_dir) == []
    closed = ledger.close_fiscal_year(frozen, opened, scratch_dir)
    after = files(scratch_dir)
    assert ledger.close_fiscal_year(frozen, opened, scratch_dir).exceptAll(closed).isEmpty()
    assert files(scratch_dir) == after


def test_an_unchanged_ledger_is_not_written_again(spark, mid_dir):
    first = jobs.consumption_ledger_rerun(spark, mid_dir)
    before = files(jobs.ledger_path(spark, mid_dir))
    assert before and jobs.consumption_ledger_rerun(spark, mid_dir).count() == first.count()
    assert files(jobs.ledger_path(spark, mid_dir)) == before


def test_versions_take_turns_and_inputs_are_told_apart(spark, scratch_dir):
    for n in range(5):
        replace_table(spark.range(n), f"{scratch_dir}/t")
        assert spark.read.parquet(published_versions(spark, f"{scratch_dir}/t")[0]).count() == n
    assert free_version(spark, f"{scratch_dir}/t") not in [p.rpartition("/")[2] for p in published_versions(spark, f"{scratch_dir}/t")]
    assert len([name for name in os.listdir(f"{scratch_dir}/t") if name.startswith("v=")]) == 3
    path = published_versions(spark, f"{scratch_dir}/t")[0]
    table = spark.read.parquet(path)
    digest = inputs_digest(table.where("id > 1"))
    assert digest == inputs_digest(spark.read.parquet(path).where("id > 1"))
    assert digest != inputs_digest(table.where("id > 2"))
    spark.range(9).write.mode("append").parquet(path)
    assert digest != inputs_digest(spark.read.parquet(path).where("id > 1"))
