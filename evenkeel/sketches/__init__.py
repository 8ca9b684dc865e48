"""Bounded-error estimates from mergeable sketches and samples."""
