"""Graph analysis of customer transfers and shared identities."""
