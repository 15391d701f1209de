"""Readers and writers: input tables, the text corpus, score files and panel CSV."""
