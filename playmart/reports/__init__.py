"""Reports on listening activity. Fact rows are not deduplicated unless noted."""
