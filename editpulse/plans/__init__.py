"""Ready-made reports and jobs over a folder of feed tables."""
