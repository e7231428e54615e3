"""DataFrame-to-DataFrame operators of the study: cleaning, profiling, sampling, features, models, metrics."""
