"""kpiwright: a Spark-native KPI warehouse for an online shop.

The package turns raw delivery feeds (customers, products, orders, order lines
and marketing spend) into a validated star schema and computes the figures a
commerce team reports on: daily KPIs, customer acquisition cost, cohorts,
retention and lifetime value, data-quality findings, and revenue forecasts with
backtests. Every operator is a function from DataFrames to DataFrames, so the
whole job is one Catalyst plan per output and runs unchanged from a laptop to a
large cluster.
"""

__version__ = "0.1.0"
