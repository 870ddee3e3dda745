"""Log models: bot detection, behaviour clustering, forecasting, anomalies and template mining."""
