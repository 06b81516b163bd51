"""Query plans: reports over the published warehouse and over the raw feed,
the load jobs, and estimates, forecasts and imputation built on them."""
