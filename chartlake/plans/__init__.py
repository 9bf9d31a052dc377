"""Jobs that keep stored tables up to date: warehouse refresh, maintenance and the daily run."""
