"""Models trained on the Silver layer: segments, cancellations, categories, volumes and anomalies."""
