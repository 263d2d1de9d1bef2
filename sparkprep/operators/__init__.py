"""DataFrame-in, DataFrame-out operators: cleaning, outliers, features, profiling."""
