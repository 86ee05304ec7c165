"""Query plans: layers, star schema, KPIs, reports, feed, estimates and learning."""
