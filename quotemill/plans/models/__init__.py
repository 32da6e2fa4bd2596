"""Statistical and machine learning models on the bars. Results are estimates, so they are tested for accuracy."""
