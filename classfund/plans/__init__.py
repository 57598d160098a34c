"""Named jobs of (spark, root, ...) returning one result DataFrame each."""
