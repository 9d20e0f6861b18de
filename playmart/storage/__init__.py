"""Storage layer for warehouse tables and the cluster's shared scratch folder."""
