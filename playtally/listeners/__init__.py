"""Listener behavior analytics: activity patterns, sessions and track-to-track transitions."""
