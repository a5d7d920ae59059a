"""Batch queries over the measure, change-event, feed-line and fetched-document tables."""
