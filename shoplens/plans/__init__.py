"""Ready-to-run jobs: batch refreshes, order jobs, and every query over a folder of tables."""
