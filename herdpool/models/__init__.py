"""Statistical models fitted on the pooled data from all studies."""
