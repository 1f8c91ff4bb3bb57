"""Correlate business process events with Spark and publish them as daily documents."""

from eventloom.settings import Settings

__all__ = ["Settings"]
