"""facturo: billing and customer-account reporting on Apache Spark.

The library turns raw exports of a travel-billing platform (bills, billing
entities, companies, booked items, saved CRM listing pages, the frozen
consumption ledger and a hand-kept warning sheet) into monthly consumption on an
October-to-September fiscal calendar, an upserted historical ledger, company,
tariff, payment and account reports, and flat publishable tables.

Every job is a lazy DataFrame plan built from built-in Spark SQL functions;
I/O lives at the edges in :mod:`facturo.sources`.
"""

__version__ = "0.1.0"
