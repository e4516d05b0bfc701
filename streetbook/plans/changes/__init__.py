"""Street change tracking: release diffs, the change feed and version history."""
