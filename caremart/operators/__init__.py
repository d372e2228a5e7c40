"""Reusable operators: data-quality rules and quarantine, provider history, audit queries."""
