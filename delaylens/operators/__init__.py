"""DataFrame -> DataFrame operators: cleaning, checks, joins, KPIs, reports, dashboard, feed, features, models."""
