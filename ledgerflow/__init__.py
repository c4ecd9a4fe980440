"""ledgerflow: receivables and revenue analytics as Spark DataFrame jobs.

The package turns landed accounting-API records (customers, invoices and
payments), a central-bank rate feed, monthly macro indicators and a chart of
accounts into checked staging tables, and from them computes receivables
aging, sales and cash summaries, KPIs, period-over-period trends, overdue-risk
scores with explanations, revenue forecasts under macro scenarios and invoice
anomaly flags.

Layout:

- ``sources``   reading landed records, rate payloads, macro and account files;
                the versioned table store.
- ``functions`` reusable ``Column`` expressions: business rules, NULL-aware
                arithmetic, report sentence formatting.
- ``operators`` DataFrame-to-DataFrame operators: staging, marts, measures,
                calendar shifts, features, data-quality reports.
- ``models``    the overdue classifier (boosted trees) with exact tree Shapley
                values, the trend-and-seasonality forecaster, the isolation
                forest and the model registry.
- ``streaming`` Structured Streaming jobs that keep staged tables current.
- ``plans``     end-to-end jobs and report queries over a landing folder.
"""

from datetime import date

DEFAULT_AS_OF = date(2025, 6, 30)
"""Reporting date of the landed snapshot; every job takes its own ``as_of``."""

__all__ = ["DEFAULT_AS_OF"]
