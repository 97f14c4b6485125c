"""Readers for stored tables, message topics and landed responses, batch or stream."""

from skyhazard.sources.tables import (
    read_responses, read_responses_stream, read_table, read_table_stream, read_topic_stream)

__all__ = ["read_responses", "read_responses_stream", "read_table", "read_table_stream",
           "read_topic_stream"]
