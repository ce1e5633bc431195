"""Sinks: counter tables, quarantine tables, JDBC, topics, files and console."""
