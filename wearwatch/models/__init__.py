"""Boosted-tree failure models: training, storage, scoring and inspection."""
