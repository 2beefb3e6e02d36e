"""Readers and writers: raw feeds, the post table, models and result documents."""
