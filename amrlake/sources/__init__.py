"""Sources and sinks: stored tables, recorded API pages, snapshots, exports."""
