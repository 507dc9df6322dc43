"""Sheets of the ledger, copies without personal data, and bills that do or don't reach the report."""

import glob
import hashlib
import hmac
import json
import os

from pyspark.sql import functions as F

from facturo import jobs
from facturo.plans import pseudonyms, sheets
from facturo.sources.schemas import LEDGER, LEDGER_COLUMNS
from facturo.sources.delimited import read_delimited
from facturo.sources.tables import job_dir, live_version_path, read_table

SECRET = b"made up for this test"


def test_reported_amounts_add_up_to_the_report(spark, mid_dir):
    flow = jobs.billed_to_reported(spark, mid_dir).cache()
    assert flow.agg(F.sum("bills")).first()[0] == read_table(spark, mid_dir, "bills").select("_id").distinct().count()
    reported = {r.range: r.total for r in flow.where("outcome = 'reported'").selectExpr("range", "reported_amount total").collect()}
    backfill = jobs.consumption_backfill(spark, mid_dir).groupBy("range").agg(F.sum("totalAmount").alias("total"))
    assert reported == {r.range: r.total for r in backfill.collect()}


def test_sheets_hold_the_whole_ledger_in_order(spark, mid_dir, scratch_dir):
    ledger = jobs.current_ledger(spark, mid_dir).limit(1000).cache()
    for rows, size in ((1000, 70), (150, 70)):
        numbered = sheets.publish_sheets(ledger.limit(rows), scratch_dir, size).orderBy("position").collect()
        assert [r.position for r in numbered] == list(range(1, rows + 1))
        assert [r.sheet for r in numbered] == [i // size + 1 for i in range(rows)]
        live = live_version_path(spark, scratch_dir)
        assert len(glob.glob(f"{live}/sheet=*")) == -(-rows // size)
        for n in range(1, -(-rows // size) + 1):
            (file,) = glob.glob(f"{live}/sheet={n}/*.csv")
            written = read_delimited(spark, file, LEDGER).collect()
            expected = [tuple(None if r[c] == "" else r[c] for c in LEDGER_COLUMNS) for r in numbered if r.sheet == n]
            assert [tuple(r) for r in written] == expected


def test_order_of_rows_is_binary_with_nulls_last(spark):
    texts = ["b", None, "é", "B", "", " b", "b ", "a", "😀", "￮"]
    df = spark.createDataFrame([(t, 1) for t in texts], "k string, v int").repartition(5)
    found = [r.k for r in sheets.numbered_rows(df, ("k",), 3).orderBy("position").collect()]
    assert found == sorted([t for t in texts if t is not None], key=lambda t: t.encode()) + [None]
    assert sheets.numbered_rows(df.limit(0), ("k",)).count() == 0


def expected_substitute(text):
    return hmac.new(SECRET, text.encode(), hashlib.sha256).hexdigest() if text else text


def test_account_objects_keep_all_but_personal_values(spark):
    # Made-up account objects.
    accounts = [
        '{"id": 7, "name": "Zoé \\"Z\\"", "email": "z@example.invalid", "more": {"name": "kept", "n": [1, null]}}',
        '{"name": "", "email": null}', '{"name": 5}', "{}", "", None, "Zoé", '["Zoé"]', '{"name": "Zoé"', '{"name": "Zoé"} Zoé',
    ]
    pages = spark.createDataFrame([(1, None, [{"id": "1", "cf_account": a} for a in accounts] + [None, {"id": "2"}])],
                                  "page_id long, fetched_at timestamp, data array<map<string,string>>")
    copied = pseudonyms.pseudonymised_crm(pages, SECRET)
    assert copied.schema.simpleString() == pages.schema.simpleString()
    data = copied.first().data
    changed = json.loads(accounts[0]) | {"name": expected_substitute('Zoé "Z"'), "email": expected_substitute("z@example.invalid")}
    assert json.loads(data[0]["cf_account"]) == changed
    assert [json.loads(d["cf_account"]) for d in data[1:4]] == [json.loads(a) for a in accounts[1:4]]
    assert [d["cf_account"] for d in data[4:10]] == ["", None, None, None, None, None]
    assert data[10:] == [None, {"id": "2"}]


def test_copies_hold_no_personal_value(spark, odd_dir):
    spark.conf.set("spark.facturo.pseudonym.secret", SECRET.decode())
    listed = {(r.field, r.record): r.substitute for r in jobs.pseudonymised_copy(spark, odd_dir).collect()}
    spark.conf.unset("spark.facturo.pseudonym.secret")
    originals = read_table(spark, odd_dir, "societies")
    live = live_version_path(spark, f"{job_dir(spark, 'pseudonymised_copy', odd_dir)}/copy")
    copy = read_table(spark, live, "societies")
    assert spark.read.parquet(f"{live}/societies.parquet").schema == originals.schema
    expected = {}
    for r in originals.collect():
        holder = r.settings and r.settings.amex and r.settings.amex.cardHolderName
        expected |= {(f, r._id): expected_substitute(t) for f, t in (("salesName", r.salesName), ("cardHolderName", holder)) if t}
    for page in read_table(spark, odd_dir, "crm_pages").collect():
        for i, fields in enumerate(page.data or []):
            account = json.loads((fields or {}).get("cf_account") or "{}")
            expected |= {(f"account_{m}", f"{page.page_id}/{i}"): expected_substitute(account[m]) for m in ("name", "email") if account.get(m)}
    assert listed == expected
    rest = [c for c in originals.columns if c not in ("salesName", "settings", "corporateCodes")]
    assert copy.select(rest).exceptAll(originals.select(rest)).isEmpty()
    # Reports made from the copies give the same figures.
    for name in os.listdir(odd_dir):
        if not os.path.exists(f"{live}/{name}"):
            os.symlink(f"{odd_dir}/{name}", f"{live}/{name}")

    def figures(folder):
        owners = jobs.account_owner_portfolio(spark, folder)
        return sorted(tuple(map(str, r)) for r in owners.drop(*[c for c, t in owners.dtypes if t == "string"]).collect())

    assert figures(live) == figures(odd_dir)
    payments = jobs.payment_method_summary(spark, live)
    assert payments.exceptAll(jobs.payment_method_summary(spark, odd_dir)).isEmpty()
