"""Entity resolution of song and artist names in events and records against the catalog."""
