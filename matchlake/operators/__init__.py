"""General DataFrame operators: cleaning, validation, profiling, modelling, metrics and
estimators. They take column names, not cricket knowledge."""
