"""Intermediate models, marts and the parameterised queries served from them."""
