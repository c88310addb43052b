"""Readers: staged tables, message topics, feed responses, document collections."""
