"""Column-level helpers: date parts, KPI labels and exchange rates."""
