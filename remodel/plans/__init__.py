"""Whole-mapping runs: checks, previews, exact reports, fused execution."""
