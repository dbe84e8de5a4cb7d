"""Dashboard KPIs and analytical reports built on the gold star schema."""
