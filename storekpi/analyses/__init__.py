"""KPI drill-down analyses: where, when and why stores perform well or poorly."""
