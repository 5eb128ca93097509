"""DataFrame -> DataFrame steps of the churn and recommendation pipelines."""
