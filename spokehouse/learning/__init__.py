"""ML models trained on trips: rider type, duration, demand, station clustering and anomalies."""
