"""Readers for the message queue, the hit store and related tables."""
