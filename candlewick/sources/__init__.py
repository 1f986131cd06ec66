"""Readers and writers: tables, landed CSV lines, crawled API pages, tick messages, sinks."""
