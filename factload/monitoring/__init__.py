"""Reports and models built on run status records, such as those from ``RunLog.history``."""
