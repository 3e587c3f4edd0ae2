"""shoplens: e-commerce event analytics on Apache Spark.

Operators take DataFrames of shop logs (behaviour, marketing, logins, orders,
receipts, raw CSV lines) and return DataFrames: trending items over sliding
windows, page views, exact and estimated unique visitors, marketing channel
counts, login-failure alerts, order payment timeouts, and payment/receipt
matching and reconciliation.  Every operator is a declarative Spark plan, so
filters and projections reach the Parquet scan and aggregations run partially
before each shuffle.

Layout:
    sources/    declared schemas, table readers, raw CSV line decoding
    functions/  column helpers: durations, epoch windows, hashing, text checks
    operators/  the analytics operators (batch)
    plans/      jobs that read the tables, run an operator and write results
    streaming/  Structured Streaming forms of the operators
"""

__version__ = "0.1.0"
