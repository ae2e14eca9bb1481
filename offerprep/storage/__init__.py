"""Storage layer for job output: folders, individual files and incrementally updated tables."""
