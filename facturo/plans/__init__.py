"""The reporting jobs, each a function from input DataFrames to a result DataFrame.

- ``consumption``: monthly consumption, its regrouping per entity, the ledger upsert, the backfill.
- ``ledger``: publishing the ledger (atomic replacement) and merging into it per fiscal year.
- ``companies``: company base, billing entities and payment methods, inactive entities, tariffs.
- ``crm``: raw CRM records and the decoded portfolio.
- ``reports``: the account report, publishable tables, publication, the cleaned warning sheet.
- ``nightly``: the scheduled end-to-end run with per-step status.
- ``bills``: bill-level analyses, validation, estimates and the audit sample.
- ``ledger_analytics``: fiscal-year totals, trends, rollups, anomalies, history checks, pivot.
- ``quality``: consistency checks across collections, CRM and reports.
- ``company_summaries``: payment, pack, corporate-code, vendor and item summaries.
- ``clusters``: companies that are probably one customer.
- ``followup``: consumption drops and contracts ending soon.
- ``year_end``: what the report leaves out, and the accrual of late bills.
- ``sheets``: the ledger in reading order, as numbered sheets.
- ``pseudonyms``: copies of company and CRM data without personal values.
- ``models``: churn scores, forecasts, segments and CRM name matching.

Reference SQL for DuckDB sits beside the code it states, as upper-case constants.
"""
