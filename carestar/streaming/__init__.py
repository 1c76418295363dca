"""Structured Streaming jobs: loading landed files exactly once, and
extracting claims from arriving bundles."""
