"""The cricket extract bound to the operators: contracts, recipes, star schema, reports,
checks, jobs, estimators, ratings and the winner model."""
