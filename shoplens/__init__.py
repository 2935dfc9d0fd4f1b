"""shoplens: customer analytics for an online shop, built on Spark DataFrames.

The package turns four raw shop tables (order lines, products, registered users and the
clickstream) into the marts, reports, models and lifetime-value estimates an analytics team
uses: RFM segments, cohort retention, the purchase funnel, market-basket rules, time-split
churn and spend features, boosted-tree models and a BG/NBD + Gamma-Gamma valuation.

Layout:

* ``sources``   - declared source schemas, mart storage, CSV and model files.
* ``functions`` - reusable column expressions and distributed helpers (exact global ranks,
  seeded hashing, special functions for the lifetime-value fits).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks, one module per analytics area.
* ``plans``     - runnable jobs: each reads the raw tables from a location and composes
  operators into one result.
* ``streaming`` - Structured Streaming versions of the marts that must stay current.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
