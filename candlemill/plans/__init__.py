"""The batch layer: jobs that maintain the raw store, the feature table and the dashboard mart."""
