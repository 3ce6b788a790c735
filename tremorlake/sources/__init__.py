"""Readers of the event feed and of the lake's layers."""
