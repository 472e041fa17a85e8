"""DataFrame-to-DataFrame operators: deliveries, dimensions, KPIs, cohorts,
sales, quality checks, insights and forecasting."""
