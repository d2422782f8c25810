"""Structured Streaming jobs: ledger summary, payment routing, bureau events."""

from lendbook.streaming.continuous import (read_bureau_events, read_payment_routing,
                                           read_posting_summary, start_bureau_events_stream,
                                           start_payment_routing_stream,
                                           start_posting_summary_stream)

__all__ = ["read_bureau_events", "read_payment_routing", "read_posting_summary",
           "start_bureau_events_stream", "start_payment_routing_stream",
           "start_posting_summary_stream"]
