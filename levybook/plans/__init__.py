"""Jobs that write output: the daily run, backfills, reloads and auxiliary table maintenance."""
