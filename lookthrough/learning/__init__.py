"""Machine learning on the ownership graph: scoring, imputation and clustering."""
