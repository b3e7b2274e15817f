"""Readers and writers: feed tables, log files, dumps, sockets and sinks."""
