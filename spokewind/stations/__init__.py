"""Jobs that process bike station snapshots from the collectors."""
