"""Models trained on staged lines: classifiers, segments, recommendations, a forecast and anomaly scores."""
