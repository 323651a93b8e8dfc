"""Statistical models for forecasting, peer group clustering and batch anomaly scoring."""
