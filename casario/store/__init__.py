"""Builds, exports and maintains the stored listing tables."""
