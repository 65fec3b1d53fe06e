"""DataFrame operators: ranking, profiling, sampling, preprocessing, models and metrics."""
